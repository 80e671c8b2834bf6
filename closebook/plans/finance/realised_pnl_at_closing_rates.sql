WITH quotes AS (
    SELECT currency, epoch_us(quoted_at) AS micros, arg_max(fx_to_eur, tick_id) AS rate
    FROM rate_ticks
    WHERE fx_to_eur > 0
    GROUP BY ALL
), closed AS (
    SELECT closing_month, currency, closing_time * 1000000 AS micros, net, net_eur
    FROM ${real_ledger}
    WHERE cmd IN (0, 1) AND closing_time > 0 AND net IS NOT NULL
)
SELECT closing_month, currency, count(*) AS trade_count,
       count(*) FILTER (rate IS NULL) AS unpriced_count,
       fsum(net / rate) AS pnl_at_closing,
       fsum(net_eur) FILTER (rate IS NOT NULL) AS pnl_at_live
FROM closed
ASOF LEFT JOIN quotes USING (currency, micros)
GROUP BY ALL
