WITH statements AS (
    SELECT effective_date, currency, login, equity::DECIMAL(28, 8) AS equity
    FROM account_history
    WHERE currency IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY effective_date, login ORDER BY equity DESC NULLS LAST, currency DESC)
), nights AS (
    SELECT effective_date, currency, sum(equity)::DOUBLE AS equity,
           (SELECT arg_max(close_rate, rate_date)
            FROM ${daily_fx_rates} AS r
            WHERE r.currency = statements.currency AND rate_date <= effective_date) AS fx_to_eur
    FROM statements
    GROUP BY effective_date, currency
)
SELECT n.*, n.equity / n.fx_to_eur AS equity_eur,
       eve.equity / n.fx_to_eur - eve.equity / eve.fx_to_eur AS fx_effect_eur
FROM nights n
LEFT JOIN nights eve ON eve.currency = n.currency AND eve.effective_date = n.effective_date - 1
