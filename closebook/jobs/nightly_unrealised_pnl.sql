SELECT DATE '2024-01-30' AS effective_date, currency, sum(net_eur) AS unrealised_pnl
FROM ${real_ledger}
WHERE cmd IN (0, 1) AND closing_time = 0
GROUP BY currency
