-- Every ledger row with the statement column that it adds to.
SELECT *,
       CASE WHEN cmd IN (0, 1) AND closing_time = 0 THEN 'open_trade_totals'
            WHEN cmd IN (0, 1) AND closing_time > 0 THEN 'close_trade_totals'
            WHEN cmd IN (6, 7) AND closing_time > 0 THEN kind
            ELSE 'none'
       END AS bucket
FROM ${valued_ledger}
