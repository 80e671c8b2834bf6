SELECT effective_period, login, pnl_change,
       rank() OVER (PARTITION BY effective_period ORDER BY pnl_change NULLS LAST) AS place,
       count(*) OVER (PARTITION BY effective_period) AS period_accounts
FROM ${live_account_pnl}
