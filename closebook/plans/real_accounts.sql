-- Real accounts with their segment and today's rate.
SELECT login,
       CASE WHEN starts_with(group_name, 'SI') THEN 'SI' ELSE 'CY' END AS regulator,
       CASE WHEN agent_account > 0 THEN 'IB' ELSE 'RETAIL' END AS ib_vs_retail,
       currency,
       fx_to_eur
FROM users
JOIN account_groups USING (group_name)
LEFT JOIN live_rates USING (currency)
WHERE NOT contains(lower(group_name), 'test') AND currency IS NOT NULL
