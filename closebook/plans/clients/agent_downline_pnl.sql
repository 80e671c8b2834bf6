WITH results AS (
    SELECT login, fsum(net_eur) AS result
    FROM ${real_ledger}
    WHERE cmd IN (0, 1) AND closing_time > 0
    GROUP BY login
)
SELECT agent AS agent_login,
       count(*) FILTER (agent = agent_account) AS direct_accounts,
       count(*) AS downline_accounts,
       coalesce(fsum(result) FILTER (agent = agent_account), 0) AS direct_pnl_eur,
       coalesce(fsum(result), 0) AS downline_pnl_eur
FROM ${agents_above}
JOIN users USING (login)
LEFT JOIN results USING (login)
WHERE agent <> login
GROUP BY agent
