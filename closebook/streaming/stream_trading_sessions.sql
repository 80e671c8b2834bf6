WITH openings AS (
    SELECT DISTINCT ticket, login, record_time, volume
    FROM trade_changes
    WHERE version = 1 AND cmd IN (0, 1) AND NOT is_deleted
), paused AS (
    SELECT *, record_time - lag(record_time) OVER (PARTITION BY login ORDER BY record_time) AS pause
    FROM openings
), numbered AS (
    SELECT *,
           count(*) FILTER (pause > 1800) OVER (PARTITION BY login ORDER BY record_time) AS number
    FROM paused
)
SELECT login, min(record_time) AS first_time, max(record_time) AS last_time,
       count(*) AS trade_count, coalesce(sum(volume), 0)::BIGINT AS total_volume
FROM numbered
GROUP BY login, number
