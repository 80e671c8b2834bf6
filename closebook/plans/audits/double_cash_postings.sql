WITH spaced AS (
    SELECT *, closing_time - lag(closing_time) OVER alike AS gap_seconds
    FROM trades
    WHERE cmd IN (6, 7) AND closing_time > 0 AND profit <> 0
    WINDOW alike AS (PARTITION BY login, cmd, profit, comment ORDER BY closing_time, ticket)
)
SELECT ticket, login, profit,
       last_value(if(gap_seconds <= 60, NULL, ticket) IGNORE NULLS) OVER chain AS original_ticket,
       gap_seconds
FROM spaced
WINDOW chain AS (PARTITION BY login, cmd, profit, comment ORDER BY closing_time, ticket)
QUALIFY gap_seconds <= 60
