SELECT symbol, effective_period, count(*) AS trade_count, count(DISTINCT login) AS account_count,
       coalesce(fsum(net_eur), 0) AS pnl_eur
FROM ${real_ledger}
JOIN ${comparison_periods} ON closing_time > epoch(TIMESTAMP '2024-01-31 02:00') - days_back * 86400
WHERE cmd IN (0, 1) AND symbol IN (SELECT symbol FROM instruments)
GROUP BY ALL
