WITH RECURSIVE profiles AS (
    SELECT DISTINCT login, player_id FROM account_mappings WHERE player_id <> ''
), reach AS (
    SELECT login, login AS other FROM account_mappings
    UNION
    SELECT reach.login, theirs.login
    FROM reach
    JOIN profiles mine ON mine.login = reach.other
    JOIN profiles theirs ON theirs.player_id = mine.player_id
)
SELECT reach.login, min(other) AS client_login, count(DISTINCT other) AS login_count,
       count(DISTINCT player_id) AS profile_count
FROM reach
LEFT JOIN profiles ON profiles.login = reach.other
GROUP BY reach.login
