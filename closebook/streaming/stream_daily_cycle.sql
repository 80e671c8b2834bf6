WITH states AS ${ledger_version_history},
valued AS (WITH trades AS (FROM states) FROM ${real_ledger}),
dates AS (
    SELECT DATE '2024-01-23' + day::INTEGER AS report_date, epoch(report_date) AS midnight
    FROM range(8) AS days(day)
), snapshots AS (
    SELECT report_date AS effective_date, regulator, ib_vs_retail, currency,
           round(round(sum(if(closing_time > 0, pnl, 0)), 2)) AS closed_pnl,
           round(round(sum(if(closing_time = 0, pnl, 0)), 2)) AS open_pnl
    FROM dates JOIN valued ON record_time <= midnight + 76200
        AND coalesce(superseded_time > midnight + 76200, true)
    WHERE (cmd IN (0, 1) AND closing_time >= 0) OR (cmd IN (6, 7) AND closing_time > 0)
    GROUP BY ALL
), history AS (
    SELECT effective_date, currency, open_pnl::DOUBLE AS open_pnl FROM snapshots
    UNION ALL
    SELECT effective_date, currency, open_pnl FROM segment_history
    WHERE effective_date NOT IN (SELECT report_date FROM dates)
), live AS (
    SELECT report_date,
           coalesce(sum(net_eur) FILTER (cmd IN (0, 1) AND closing_time > midnight + 7200), 0)
               AS closed_today_pnl,
           coalesce(sum(amount) FILTER (cmd IN (6, 7) AND in_live AND closing_time > midnight
                                        AND record_time > midnight + 7200), 0)::DOUBLE
               AS balance_transactions_pnl,
           coalesce(sum(net_eur) FILTER (cmd IN (0, 1) AND closing_time = 0), 0) AS open_pnl_eur
    FROM dates LEFT JOIN valued ON record_time <= midnight + 86399
        AND coalesce(superseded_time > midnight + 86399, true)
    GROUP BY ALL
), baselines AS (
    SELECT effective_date + 1 AS report_date, sum(open_pnl / fx_to_eur) AS baseline
    FROM history LEFT JOIN live_rates USING (currency) GROUP BY ALL
), controls AS (
    SELECT effective_date AS report_date, count(*) AS stored_rows, sum(closed_pnl) AS stored_pnl
    FROM snapshots GROUP BY ALL
)
SELECT live.*, coalesce(baseline, 0) AS eod_open_pnl,
       eod_open_pnl - closed_today_pnl - balance_transactions_pnl - open_pnl_eur AS live_pnl_eur,
       coalesce(stored_rows, 0) AS snapshot_rows,
       coalesce(stored_pnl, 0)::DOUBLE AS snapshot_closed_pnl
FROM live LEFT JOIN baselines USING (report_date) LEFT JOIN controls USING (report_date)
