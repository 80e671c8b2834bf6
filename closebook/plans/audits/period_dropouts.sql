WITH standing AS (
    SELECT login, equity::DECIMAL(28, 8) - deposits::DECIMAL(28, 8) AS pnl
    FROM ${account_statement}
), live AS (
    SELECT unnest(['DAILY', 'WEEKLY', 'BIWEEKLY', 'MONTHLY']) AS effective_period, login
    FROM standing
    WHERE abs(pnl) > 0.1
), past AS (
    SELECT effective_period, login
    FROM account_history
    JOIN ${comparison_periods} ON effective_date = DATE '2024-01-30' - days_back
), dropped AS (
    SELECT *, 'no_baseline' AS reason FROM (FROM live EXCEPT FROM past)
    UNION ALL
    SELECT *, 'not_live' FROM (FROM past EXCEPT FROM live)
)
SELECT effective_period, login, reason, pnl::DOUBLE AS current_pnl
FROM dropped
LEFT JOIN standing USING (login)
