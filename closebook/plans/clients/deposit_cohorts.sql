WITH closed AS (
    SELECT * FROM ${real_ledger} WHERE closing_time > 0
), members AS (
    SELECT login, min(closing_month) AS cohort_month,
           unnest(generate_series(cohort_month, DATE '2024-01-01', INTERVAL 1 MONTH))::DATE AS month
    FROM closed
    WHERE kind = 'deposits' AND profit > 0
    GROUP BY login
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS month_number,
       count(DISTINCT members.login) AS cohort_accounts,
       count(DISTINCT traded.login) AS active_accounts,
       coalesce(fsum(net_eur), 0) AS pnl_eur
FROM members
LEFT JOIN (FROM closed WHERE cmd IN (0, 1)) AS traded
    ON traded.login = members.login AND closing_month = month
GROUP BY ALL
