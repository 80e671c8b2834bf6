WITH checked AS (
    SELECT ticket, login, symbol, currency
    FROM trades
    LEFT JOIN users USING (login)
    LEFT JOIN account_groups USING (group_name)
    WHERE cmd IN (0, 1)
), broken (rule_name, bad_value, ticket, login) AS (
    SELECT 'symbol_over_16', symbol, ticket, login FROM checked WHERE length(symbol) > 16
    UNION ALL
    SELECT 'currency_over_6', currency, ticket, login FROM checked WHERE length(currency) > 6
    UNION ALL
    SELECT 'currency_over_16', currency, ticket, login FROM checked WHERE length(currency) > 16
    UNION ALL
    SELECT 'currency_null', NULL, ticket, login FROM checked WHERE currency IS NULL
)
SELECT rule_name, bad_value, count(*) AS trade_count, count(DISTINCT login) AS account_count,
       min(ticket) AS first_ticket
FROM broken
GROUP BY ALL
