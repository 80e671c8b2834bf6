WITH results AS (
    SELECT symbol, login, round(fsum(net_eur)::DECIMAL(28, 8), 2) AS result
    FROM ${real_ledger}
    WHERE cmd IN (0, 1) AND closing_time >= 0 AND symbol IN (SELECT symbol FROM instruments)
    GROUP BY ALL
)
SELECT symbol, if(result > 0, 'winner', 'loser') AS side,
       (row_number() OVER (PARTITION BY symbol, side ORDER BY abs(result) DESC, login))::INTEGER
           AS place,
       login, result::DOUBLE AS pnl_eur
FROM results
WHERE result <> 0
QUALIFY place <= 10
