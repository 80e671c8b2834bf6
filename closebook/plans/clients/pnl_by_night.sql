-- Each account's stored lifetime P&L per night.
SELECT login, effective_date, max(equity::DECIMAL(28, 8) - deposits::DECIMAL(28, 8)) AS pnl
FROM account_history
GROUP BY ALL
