SELECT * FROM ${live_account_pnl} WHERE effective_period = 'WEEKLY'
