SELECT coalesce(sum(amount / fx_to_eur) FILTER (component = 'closed'), 0) AS closed_today_pnl,
       coalesce(sum(amount) FILTER (component = 'adjustment'), 0)::DOUBLE
           AS balance_transactions_pnl,
       coalesce(sum(amount / fx_to_eur) FILTER (component = 'open'), 0) AS open_pnl_eur,
       coalesce(sum(amount / fx_to_eur) FILTER (component = 'last_night'), 0) AS eod_open_pnl,
       eod_open_pnl - closed_today_pnl - balance_transactions_pnl - open_pnl_eur AS live_pnl_eur
FROM ${broker_components}
