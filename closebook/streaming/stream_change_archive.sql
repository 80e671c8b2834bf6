SELECT make_timestamp(record_time * 1000000)::DATE AS record_date,
       count(*) AS change_count,
       count(DISTINCT ticket) AS ticket_count,
       count(*) FILTER (is_deleted) AS deletions,
       coalesce(sum(profit::DECIMAL(28, 8)), 0)::DOUBLE AS profit_checksum
FROM (SELECT DISTINCT * FROM trade_changes)
GROUP BY ALL
