SELECT regulator, ib_vs_retail, currency, round(sum(net), 2)::DOUBLE AS open_pnl
FROM ${real_ledger}
WHERE cmd IN (0, 1) AND closing_time = 0
GROUP BY ALL
