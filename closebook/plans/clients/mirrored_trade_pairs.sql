WITH closed AS (
    SELECT * FROM trades WHERE cmd IN (0, 1) AND opening_time > 0 AND closing_time > 0
), widened AS (
    SELECT *, unnest(generate_series(opening_time - 5, opening_time + 5)) AS near_time FROM closed
)
SELECT a.login AS login_a, b.login AS login_b,
       count(*) FILTER (a.cmd = b.cmd) AS same_side,
       count(*) FILTER (a.cmd <> b.cmd) AS opposite_side,
       count(DISTINCT a.symbol) AS symbol_count
FROM widened a
JOIN closed b ON b.symbol = a.symbol AND b.volume = a.volume AND b.opening_time = a.near_time
WHERE a.login < b.login AND abs(a.closing_time - b.closing_time) <= 5
GROUP BY ALL
HAVING count(*) >= 3
