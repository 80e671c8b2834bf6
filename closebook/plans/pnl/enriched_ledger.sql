SELECT ticket, login, regulator, ib_vs_retail, currency,
       coalesce(symbol IN (SELECT symbol FROM instruments), false) AS is_listed,
       CASE WHEN closing_time = 0 THEN 'open' WHEN closing_time > 0 THEN 'closed' ELSE 'unknown' END
           AS trade_state,
       CASE WHEN closing_time > 0 THEN to_timestamp(closing_time) END AS closed_at,
       pnl::DOUBLE AS ledger_pnl,
       pnl::DOUBLE / fx_to_eur AS pnl_eur
FROM ${real_ledger}
