WITH stored AS (
    SELECT DISTINCT effective_date, login, bucket, stored::DECIMAL(28, 8) AS stored,
           epoch(effective_date + TIME '20:59') AS moment
    FROM (UNPIVOT account_history
          ON deposits, balance_from_bonus, bonus, balance_fixed, inactivity_fee, interest,
             brokeree_fee, close_trade_totals
          INTO NAME bucket VALUE stored)
), compared AS (
    SELECT effective_date, s.login, s.bucket, stored,
           coalesce(sum(amount), 0) AS ledger,
           coalesce(sum(amount) FILTER (record_time > moment), 0) AS late
    FROM stored AS s
    LEFT JOIN ${bucketed_ledger} AS l
        ON l.login = s.login AND l.bucket = s.bucket AND closing_time <= moment
    GROUP BY ALL
)
SELECT effective_date, login, bucket, stored::DOUBLE AS stored_amount,
       ledger::DOUBLE AS ledger_amount, (stored - ledger)::DOUBLE AS difference,
       late::DOUBLE AS late_amount
FROM compared
QUALIFY abs(stored - ledger) > 0.1 AND 1 = row_number() OVER (
    PARTITION BY effective_date, login, bucket ORDER BY abs(stored - ledger) DESC, stored DESC)
