WITH changes AS (
    SELECT ticket, version, record_time, arrived_at, is_deleted, count(*) AS copies
    FROM trade_changes
    GROUP BY ALL
), compared AS (
    SELECT c.*,
           bool_or(o.version > c.version AND o.arrived_at < c.arrived_at) AS is_overtaken,
           bool_or(o.version < c.version) AND NOT bool_or(o.version = c.version - 1) AS follows_gap
    FROM changes c
    JOIN changes o ON o.ticket = c.ticket
    GROUP BY ALL
)
SELECT make_timestamp(record_time * 1000000)::DATE AS record_date,
       sum(copies)::BIGINT AS deliveries,
       count(*) AS change_count,
       count(*) FILTER (is_deleted) AS deletions,
       count(*) FILTER (epoch_us(arrived_at) > (record_time + 300) * 1000000) AS late_changes,
       count(*) FILTER (is_overtaken) AS overtaken_changes,
       count(*) FILTER (follows_gap) AS changes_after_gap
FROM compared
GROUP BY ALL
