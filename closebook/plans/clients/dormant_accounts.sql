SELECT login, currency, equity::DOUBLE AS equity,
       max(closing_date) FILTER (cmd IN (0, 1) AND closing_time > 0) AS last_trade_date,
       max(closing_date) FILTER (kind = 'inactivity_fee' AND closing_time > 0) AS last_fee_date
FROM ${real_ledger}
JOIN ${equity_by_login} AS funded USING (login)
WHERE funded.equity > 0.1 AND open_trades = 0
GROUP BY ALL
HAVING last_trade_date IS NULL OR DATE '2024-01-30' - last_trade_date > 90
