SELECT coalesce(client_login, login) AS client_login,
       count(*) AS account_count,
       count(*) FILTER (fx_to_eur IS NULL) AS unpriced_count,
       fsum(equity / fx_to_eur) AS equity_eur,
       fsum((equity - deposits) / fx_to_eur) AS pnl_eur
FROM ${account_statement}
LEFT JOIN live_rates USING (currency)
LEFT JOIN ${linked_accounts} USING (login)
GROUP BY 1
