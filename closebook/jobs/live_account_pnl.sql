WITH standing AS (
    SELECT login, equity, equity::DECIMAL(28, 8) - deposits::DECIMAL(28, 8) AS pnl
    FROM ${account_statement}
), converted AS (
    SELECT login,
           round(sum(pnl / fx_to_eur)::DECIMAL(28, 8), 2) AS pnl_now,
           round(sum(equity / fx_to_eur)::DECIMAL(28, 8), 2)::DOUBLE AS equity_eur
    FROM standing
    LEFT JOIN account_mappings USING (login)
    LEFT JOIN live_rates USING (currency)
    WHERE abs(pnl) > 0.1
    GROUP BY login
)
SELECT login, pnl_now::DOUBLE AS pnl_change, equity_eur, 'LIVE' AS effective_period
FROM converted
UNION ALL
SELECT login, (pnl_now - pnl_then)::DOUBLE, equity_eur, effective_period
FROM converted
JOIN ${converted_history} USING (login)
JOIN ${comparison_periods} ON effective_date = DATE '2024-01-30' - days_back
