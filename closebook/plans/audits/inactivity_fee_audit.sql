WITH fees AS (
    SELECT ticket, login, profit, closing_time
    FROM ${valued_ledger}
    WHERE kind = 'inactivity_fee' AND closing_time > 0 AND profit < 0
), openings AS (
    SELECT login, opening_time, max(ticket) AS last_trade_ticket
    FROM trades
    WHERE cmd IN (0, 1) AND opening_time > 0
    GROUP BY ALL
)
SELECT ticket, fees.login, profit, last_trade_ticket,
       (closing_time - opening_time) // 86400 AS idle_days,
       coalesce(idle_days < 90, false) AS too_early
FROM fees
ASOF LEFT JOIN openings ON fees.login = openings.login AND closing_time >= opening_time
