-- Among statements of equal equity any would do. The job takes the greatest, column by column.
SELECT effective_date, login, equity, deposits,
       count(*) OVER (PARTITION BY effective_date, login) - 1 AS rows_dropped
FROM account_history
QUALIFY row_number() OVER (
    PARTITION BY effective_date, login
    ORDER BY equity DESC NULLS LAST, player_id DESC NULLS LAST, regulator DESC,
             ib_vs_retail DESC NULLS LAST, currency DESC NULLS LAST, deposits DESC NULLS LAST
) = 1
