-- Each account's stored lifetime P&L per night, in EUR at today's rates.
SELECT login, effective_date,
       round(
           sum((equity::DECIMAL(28, 8) - deposits::DECIMAL(28, 8)) / fx_to_eur)::DECIMAL(28, 8), 2
       ) AS pnl_then
FROM account_history
LEFT JOIN account_mappings USING (login)
LEFT JOIN live_rates ON live_rates.currency = account_mappings.currency
GROUP BY ALL
