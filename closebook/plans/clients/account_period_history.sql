WITH nights AS ${pnl_by_night}, compared AS (
    SELECT n.*, n.effective_date - past.effective_date AS days, (n.pnl - past.pnl)::DOUBLE AS change
    FROM nights n
    JOIN nights past ON past.login = n.login
    WHERE n.effective_date - past.effective_date IN (0, 1, 7, 15, 30)
)
SELECT login, effective_date, pnl::DOUBLE AS pnl,
       max(change) FILTER (days = 1) AS daily_change,
       max(change) FILTER (days = 7) AS weekly_change,
       max(change) FILTER (days = 15) AS biweekly_change,
       max(change) FILTER (days = 30) AS monthly_change
FROM compared
GROUP BY ALL
