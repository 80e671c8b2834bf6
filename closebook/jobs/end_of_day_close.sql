WITH stored (history_name, effective_date, control) AS (
    SELECT 'account', effective_date, equity
    FROM account_history WHERE effective_date <> DATE '2024-01-30'
    UNION ALL
    SELECT 'segment', effective_date, closed_pnl
    FROM segment_history WHERE effective_date <> DATE '2024-01-30'
    UNION ALL
    SELECT 'account', effective_date, equity FROM ${nightly_account_pnl}
    UNION ALL
    SELECT 'segment', effective_date, closed_pnl FROM ${nightly_segment_pnl}
    UNION ALL
    SELECT 'symbol', effective_date, closed_pnl FROM ${nightly_symbol_pnl}
    UNION ALL
    SELECT 'unrealised', effective_date, unrealised_pnl FROM ${nightly_unrealised_pnl}
)
SELECT history_name, effective_date, count(*) AS row_count, sum(control) AS control_total
FROM stored
GROUP BY ALL
