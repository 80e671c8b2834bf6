SELECT closed_today_pnl + balance_transactions_pnl AS closed_pnl FROM ${live_broker_pnl}
