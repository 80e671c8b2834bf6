WITH merged AS ${ledger_upsert}
SELECT login,
       coalesce(b.equity, 0)::DOUBLE AS equity_before,
       coalesce(a.equity, 0)::DOUBLE AS equity_after,
       (coalesce(a.equity, 0) - coalesce(b.equity, 0))::DOUBLE AS equity_change,
       coalesce(a.open_trades, 0) AS open_trades
FROM ${equity_by_login} AS b
FULL JOIN (WITH trades AS (FROM merged) FROM ${equity_by_login}) AS a USING (login)
