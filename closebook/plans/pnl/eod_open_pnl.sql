SELECT eod_open_pnl FROM ${live_broker_pnl}
