WITH monthly AS (
    SELECT closing_month, regulator, currency,
           if(kind = 'deposits', if(profit < 0, 'withdrawal', 'deposit'), kind) AS flow_kind,
           count(*) AS row_count, count(DISTINCT login) AS account_count, sum(amount) AS total
    FROM ${real_ledger}
    WHERE cmd IN (6, 7) AND closing_time > 0 AND profit IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (total), total::DOUBLE AS amount,
       (sum(total) OVER so_far)::DOUBLE AS amount_to_date
FROM monthly
WINDOW so_far AS (PARTITION BY regulator, currency, flow_kind ORDER BY closing_month)
