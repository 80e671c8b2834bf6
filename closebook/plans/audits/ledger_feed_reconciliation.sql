WITH latest AS (
    SELECT * EXCLUDE (arrived_at) FROM trade_changes
    QUALIFY row_number() OVER (PARTITION BY ticket ORDER BY version DESC) = 1
), differing AS (
    SELECT * FROM latest EXCEPT SELECT *, false FROM trades
)
SELECT ticket,
       CASE WHEN t.version IS NULL THEN 'not_in_ledger'
            WHEN t.version = d.version THEN 'conflict'
            WHEN t.version > d.version THEN 'feed_behind'
            WHEN is_deleted THEN 'not_deleted'
            ELSE 'ledger_behind'
       END AS finding,
       t.version AS ledger_version, d.version AS feed_version
FROM differing d
LEFT JOIN trades t USING (ticket)
WHERE t.version IS NOT NULL OR NOT is_deleted
