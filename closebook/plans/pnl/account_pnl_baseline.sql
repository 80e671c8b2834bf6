SELECT login, pnl_then::DOUBLE AS pnl_change
FROM ${converted_history}
WHERE effective_date = DATE '2024-01-29'
