SELECT DATE '2024-01-30' AS effective_date, symbol, currency,
       round(coalesce(fsum(net_eur) FILTER (closing_time > 0), 0)::DECIMAL(28, 8), 2)::DOUBLE
           AS closed_pnl,
       round(coalesce(fsum(net_eur) FILTER (closing_time = 0), 0)::DECIMAL(28, 8), 2)::DOUBLE
           AS open_pnl
FROM ${real_ledger}
WHERE cmd IN (0, 1) AND symbol IN (SELECT symbol FROM instruments)
GROUP BY symbol, currency
