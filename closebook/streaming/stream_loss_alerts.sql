WITH trades AS (
    SELECT DISTINCT * FROM trade_changes
)
SELECT ticket, version, login, record_time, round(net_eur::DECIMAL(28, 8), 2)::DOUBLE AS pnl_eur
FROM ${real_ledger}
WHERE NOT is_deleted AND cmd IN (0, 1) AND closing_time = 0 AND net_eur IS NOT NULL
QUALIFY pnl_eur <= -100 AND lag(pnl_eur, 1, 0) OVER (PARTITION BY ticket ORDER BY version) > -100
