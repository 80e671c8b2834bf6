WITH due AS (
    SELECT *,
           closing_date + if(closing_time > epoch(closing_date + TIME '21:10'), 1, 0)
               AS effective_date,
           record_time - epoch(effective_date + TIME '21:10')::BIGINT AS delay
    FROM ${real_ledger}
    WHERE cmd IN (0, 1, 6, 7) AND closing_time > 0
)
SELECT effective_date, currency, count(*) AS late_rows, count(DISTINCT login) AS account_count,
       coalesce(sum(amount), 0)::DOUBLE AS late_amount, max(delay) AS longest_delay
FROM due
WHERE delay > 0
GROUP BY ALL
