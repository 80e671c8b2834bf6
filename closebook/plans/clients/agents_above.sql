-- Every user with every agent that its links lead to, itself included if they lead back.
WITH RECURSIVE links AS (
    SELECT login, agent_account AS agent
    FROM users
    WHERE agent_account > 0 AND agent_account IN (SELECT login FROM users)
), walk AS (
    SELECT * FROM links
    UNION
    SELECT walk.login, links.agent FROM walk JOIN links ON links.login = walk.agent
)
SELECT login, agent, agent NOT IN (SELECT login FROM links) AS is_top FROM walk
