-- Equity and open trades of every login in the ledger.
SELECT login,
       coalesce(sum(amount) FILTER ((cmd IN (0, 1) AND closing_time >= 0)
                                    OR (cmd IN (6, 7) AND closing_time > 0)), 0) AS equity,
       count(*) FILTER (cmd IN (0, 1) AND closing_time = 0) AS open_trades
FROM ${valued_ledger}
GROUP BY login
