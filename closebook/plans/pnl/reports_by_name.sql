SELECT 'nightly_segment_pnl' AS report_name, count(*) AS row_count, sum(closed_pnl) AS control_total
FROM ${nightly_segment_pnl}
UNION ALL
SELECT 'nightly_symbol_pnl', count(*), sum(closed_pnl) FROM ${nightly_symbol_pnl}
UNION ALL
SELECT 'nightly_unrealised_pnl', count(*), sum(unrealised_pnl) FROM ${nightly_unrealised_pnl}
UNION ALL
SELECT 'nightly_account_pnl', count(*), sum(equity) FROM ${nightly_account_pnl}
UNION ALL
SELECT 'account_statement', count(*), sum(equity) FROM ${account_statement}
UNION ALL
SELECT 'live_account_pnl', count(*), sum(pnl_change) FROM ${live_account_pnl}
UNION ALL
SELECT 'live_broker_pnl', count(*), sum(live_pnl_eur) FROM ${live_broker_pnl}
