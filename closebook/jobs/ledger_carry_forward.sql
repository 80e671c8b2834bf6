WITH placed AS (
    SELECT login, bucket, if(bucket = 'none', NULL, amount) AS amount,
           coalesce(closing_time > 0 AND closing_time < epoch(DATE '2024-01-01')
                    AND record_time < epoch(DATE '2024-01-01'), false) AS settled
    FROM ${bucketed_ledger}
)
SELECT login, bucket,
       count(*) FILTER (settled) AS archived_rows,
       count(*) FILTER (NOT settled) AS working_rows,
       coalesce(sum(amount) FILTER (settled), 0)::DOUBLE AS carried_amount,
       coalesce(sum(amount), 0)::DOUBLE AS total_amount
FROM placed
GROUP BY ALL
