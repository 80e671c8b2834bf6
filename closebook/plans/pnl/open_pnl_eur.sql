SELECT open_pnl_eur FROM ${live_broker_pnl}
