-- Every row that a component of the broker's live P&L selects.
SELECT 'closed' AS component, regulator, ib_vs_retail, currency, amount, fx_to_eur
FROM ${real_ledger}
WHERE cmd IN (0, 1) AND closing_time > epoch(TIMESTAMP '2024-01-30 02:00')
UNION ALL
SELECT 'adjustment', regulator, ib_vs_retail, currency, amount, fx_to_eur
FROM ${real_ledger}
WHERE cmd IN (6, 7) AND in_live
  AND closing_time > epoch(TIMESTAMP '2024-01-30 00:00')
  AND record_time > epoch(TIMESTAMP '2024-01-30 02:00')
UNION ALL
SELECT 'open', regulator, ib_vs_retail, currency, amount, fx_to_eur
FROM ${real_ledger}
WHERE cmd IN (0, 1) AND closing_time = 0
UNION ALL
SELECT 'last_night', regulator, ib_vs_retail, currency, open_pnl::DECIMAL(28, 8), fx_to_eur
FROM segment_history
LEFT JOIN live_rates USING (currency)
WHERE effective_date = DATE '2024-01-29'
