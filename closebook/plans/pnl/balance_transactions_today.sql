SELECT balance_transactions_pnl FROM ${live_broker_pnl}
