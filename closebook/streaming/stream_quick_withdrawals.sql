WITH trades AS (
    SELECT DISTINCT * FROM trade_changes WHERE version = 1 AND NOT is_deleted
), transfers AS (
    SELECT * FROM ${valued_ledger} WHERE kind = 'deposits'
)
SELECT w.ticket, w.login, w.profit,
       count(*) AS deposit_count, sum(d.amount)::DOUBLE AS deposit_total
FROM transfers w
JOIN transfers d ON d.login = w.login AND w.record_time - d.record_time BETWEEN 1 AND 86400
WHERE w.profit < 0 AND d.profit > 0
GROUP BY ALL
