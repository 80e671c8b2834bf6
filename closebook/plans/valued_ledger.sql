-- Every ledger row with its amounts as decimals and its kind.
SELECT *,
       profit::DECIMAL(28, 8) + commission::DECIMAL(28, 8) + storage::DECIMAL(28, 8) AS net,
       CASE WHEN cmd IN (0, 1) THEN net ELSE profit::DECIMAL(28, 8) END AS amount,
       CASE WHEN cmd = 7 THEN 'bonus'
            WHEN cmd IS DISTINCT FROM 6 THEN NULL
            WHEN contains(lower(comment), 'iac') THEN 'inactivity_fee'
            WHEN contains(lower(comment), 'int0') THEN 'interest'
            WHEN contains(lower(comment), 'balance from bonus') THEN 'balance_from_bonus'
            WHEN contains(lower(comment), 'balance fixed') THEN 'balance_fixed'
            WHEN contains(lower(comment), 'fee #') THEN 'brokeree_fee'
            ELSE 'deposits'
       END AS kind,
       CASE WHEN cmd IN (0, 1) OR kind <> 'deposits' THEN amount ELSE 0 END AS pnl,
       coalesce(contains(comment, 'IAC')
                OR contains(comment, 'balance from bonus')
                OR comment IN ('INT01', 'INT001', 'balance fixed')
                OR starts_with(comment, 'fee #'), false) AS in_live,
       DATE '1970-01-01' + floor(opening_time / 86400)::INTEGER AS opening_date,
       DATE '1970-01-01' + floor(closing_time / 86400)::INTEGER AS closing_date,
       date_trunc('month', closing_date)::DATE AS closing_month
FROM trades
