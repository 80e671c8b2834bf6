WITH nights AS (
    SELECT *, max(pnl) OVER (PARTITION BY login ORDER BY effective_date) AS high
    FROM ${pnl_by_night}
    WHERE pnl IS NOT NULL
), deepest AS (
    SELECT login, high - pnl AS fall, high AS peak, effective_date AS trough
    FROM nights
    QUALIFY row_number() OVER (PARTITION BY login ORDER BY fall DESC, effective_date) = 1
)
SELECT login, count(*) AS night_count, fall::DOUBLE AS max_drawdown,
       min(effective_date) FILTER (fall > 0 AND pnl = peak) AS peak_date,
       min(trough) FILTER (fall > 0) AS trough_date,
       min(effective_date) FILTER (fall > 0 AND pnl >= peak AND effective_date > trough)
           AS recovery_date
FROM nights
JOIN deepest USING (login)
GROUP BY login, fall
