WITH positions AS (
    SELECT *,
           coalesce(if(cmd = 0, volume, -volume), 0) AS signed_volume,
           sum(signed_volume) OVER (PARTITION BY symbol, login) AS own_net
    FROM ${real_ledger}
    WHERE cmd IN (0, 1) AND closing_time = 0 AND symbol IS NOT NULL
)
SELECT symbol, count(*) AS open_trades,
       coalesce(sum(volume) FILTER (cmd = 0), 0)::BIGINT AS buy_volume,
       coalesce(sum(volume) FILTER (cmd = 1), 0)::BIGINT AS sell_volume,
       sum(signed_volume)::BIGINT AS net_volume,
       coalesce(fsum(net_eur), 0) AS open_pnl_eur,
       first(login ORDER BY abs(own_net) DESC, login) AS top_login,
       first(own_net ORDER BY abs(own_net) DESC, login)::BIGINT AS top_net_volume
FROM positions
GROUP BY symbol
