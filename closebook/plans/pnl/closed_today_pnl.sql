SELECT closed_today_pnl FROM ${live_broker_pnl}
