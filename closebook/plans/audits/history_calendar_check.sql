WITH stored (history_name, effective_date, copies) AS (
    SELECT 'account', effective_date, count(*)
    FROM account_history GROUP BY effective_date, login
    UNION ALL
    SELECT 'segment', effective_date, count(*)
    FROM segment_history GROUP BY effective_date, regulator, ib_vs_retail, currency
), calendar AS (
    SELECT history_name,
           unnest(generate_series(min(effective_date), DATE '2024-01-29', INTERVAL 1 DAY))::DATE
               AS effective_date
    FROM stored
    GROUP BY history_name
)
SELECT history_name, effective_date,
       coalesce(sum(copies), 0)::BIGINT AS row_count,
       count(copies) AS key_count,
       count(*) FILTER (copies > 1) AS repeated_keys,
       key_count = 0 AS is_missing
FROM calendar
LEFT JOIN stored USING (history_name, effective_date)
GROUP BY history_name, effective_date
