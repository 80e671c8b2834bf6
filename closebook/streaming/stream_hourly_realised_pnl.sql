WITH trades AS (
    SELECT * FROM trade_changes
    QUALIFY row_number() OVER (PARTITION BY ticket ORDER BY version DESC) = 1
)
SELECT to_timestamp(closing_time // 3600 * 3600) AS hour_start, symbol,
       count(*) AS trade_count, coalesce(fsum(net_eur), 0) AS pnl_eur
FROM ${real_ledger}
WHERE NOT is_deleted AND cmd IN (0, 1) AND closing_time >= epoch(DATE '2024-01-23')
GROUP BY ALL
