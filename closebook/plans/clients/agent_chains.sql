SELECT login,
       if(count(agent) = 0, login, max(agent) FILTER (is_top)) AS top_login,
       if(top_login IS NULL, NULL, count(agent))::INTEGER AS depth,
       CASE WHEN top_login IS NOT NULL THEN 'rooted'
            WHEN bool_or(agent = login) THEN 'in_loop'
            ELSE 'under_loop'
       END AS chain_state
FROM users
LEFT JOIN ${agents_above} USING (login)
GROUP BY login
