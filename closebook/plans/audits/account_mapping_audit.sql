WITH checked AS (
    SELECT a.login, a.currency AS group_currency, count(m.login) AS mapping_rows,
           unnest([
               if(count(m.login) = 0, 'unmapped', NULL),
               if(count(m.login) > 0 AND count(m.currency) = 0, 'no_currency', NULL),
               if(count(m.currency) > 1, 'multiplied', NULL),
               if(bool_or(m.currency <> a.currency), 'other_currency', NULL),
               if(bool_or(m.currency IS NOT NULL AND (r.fx_to_eur > 0) IS NOT TRUE),
                  'no_rate', NULL)
           ]) AS problem
    FROM ${real_accounts} AS a
    LEFT JOIN account_mappings m ON m.login = a.login
    LEFT JOIN live_rates r ON r.currency = m.currency
    GROUP BY a.login, a.currency
)
SELECT login, problem, group_currency, mapping_rows FROM checked WHERE problem IS NOT NULL
