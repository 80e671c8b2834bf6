WITH merged AS ${ledger_upsert}
SELECT regulator, ib_vs_retail, currency, count(*) AS account_count,
       count(*) FILTER (equity < 0) AS deficit_accounts, fx_to_eur,
       sum(greatest(equity, 0)::DECIMAL(28, 8)) / fx_to_eur AS owed_eur,
       sum(least(equity, 0)::DECIMAL(28, 8)) / fx_to_eur AS deficit_eur,
       sum(equity::DECIMAL(28, 8) - deposits::DECIMAL(28, 8)) / fx_to_eur AS pnl_eur
FROM (WITH trades AS (FROM merged) FROM ${account_statement})
LEFT JOIN ${stream_live_rates} USING (currency)
GROUP BY regulator, ib_vs_retail, currency, fx_to_eur
