WITH days AS (
    SELECT symbol, -fsum(net_eur) AS result
    FROM ${real_ledger}
    WHERE cmd IN (0, 1) AND closing_time > 0 AND symbol IS NOT NULL AND net_eur IS NOT NULL
    GROUP BY symbol, ceil((closing_time - 7200) / 86400)
), tails AS (
    SELECT symbol, count(*) AS day_count,
           list(result ORDER BY result)[1:(count(*) + 19) // 20] AS bad
    FROM days
    GROUP BY symbol
)
SELECT symbol, day_count, bad[-1] AS var_95, list_avg(bad) AS shortfall_95, bad[1] AS worst_day_pnl
FROM tails
