SELECT regulator, ib_vs_retail, currency, round(sum(pnl), 2)::DOUBLE AS closed_pnl
FROM ${real_ledger}
WHERE cmd IN (0, 1, 6, 7) AND closing_time > 0
GROUP BY ALL
