WITH booked AS (
    SELECT *,
           coalesce(kind, if(closing_time = 0, 'open', 'closed')) AS bucket
    FROM ${real_ledger}
    WHERE (cmd IN (0, 1) AND closing_time >= 0) OR (cmd IN (6, 7) AND closing_time > 0)
)
SELECT (SELECT min(player_id) FROM account_mappings m WHERE m.login = booked.login) AS player_id,
       login, regulator, ib_vs_retail, currency,
       coalesce(sum(amount) FILTER (bucket = 'deposits'), 0)::DOUBLE AS deposits,
       coalesce(sum(amount) FILTER (bucket = 'balance_from_bonus'), 0)::DOUBLE
           AS balance_from_bonus,
       coalesce(sum(amount) FILTER (bucket = 'bonus'), 0)::DOUBLE AS bonus,
       coalesce(sum(amount) FILTER (bucket = 'balance_fixed'), 0)::DOUBLE AS balance_fixed,
       coalesce(sum(amount) FILTER (bucket = 'inactivity_fee'), 0)::DOUBLE AS inactivity_fee,
       coalesce(sum(amount) FILTER (bucket = 'interest'), 0)::DOUBLE AS interest,
       coalesce(sum(amount) FILTER (bucket = 'brokeree_fee'), 0)::DOUBLE AS brokeree_fee,
       coalesce(sum(amount) FILTER (bucket = 'open'), 0)::DOUBLE AS open_trade_totals,
       coalesce(sum(amount) FILTER (bucket = 'closed'), 0)::DOUBLE AS close_trade_totals,
       coalesce(sum(amount), 0)::DOUBLE AS equity
FROM booked
GROUP BY login, regulator, ib_vs_retail, currency
