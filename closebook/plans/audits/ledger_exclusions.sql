SELECT CASE WHEN users.login IS NULL THEN 'no_user'
            WHEN users.group_name IS NULL THEN 'no_group'
            WHEN contains(lower(users.group_name), 'test') THEN 'test_group'
            WHEN currency IS NULL THEN 'no_currency'
            WHEN cmd IS NULL OR cmd NOT IN (0, 1, 6, 7) THEN 'other_cmd'
            WHEN closing_time IS NULL OR closing_time < 0 OR (closing_time = 0 AND cmd IN (6, 7))
                THEN 'bad_time'
            WHEN amount IS NULL THEN 'null_amount'
            WHEN fx_to_eur IS NULL OR fx_to_eur <= 0 THEN 'no_rate'
            WHEN cmd IN (0, 1) AND (symbol IN (SELECT symbol FROM instruments)) IS NOT TRUE
                THEN 'unlisted_symbol'
            ELSE 'counted'
       END AS reason,
       currency,
       count(*) AS row_count,
       count(DISTINCT login) AS account_count,
       coalesce(sum(profit::DECIMAL(28, 8)), 0)::DOUBLE AS profit_total
FROM ${valued_ledger}
LEFT JOIN users USING (login)
LEFT JOIN account_groups USING (group_name)
LEFT JOIN live_rates USING (currency)
GROUP BY 1, 2
