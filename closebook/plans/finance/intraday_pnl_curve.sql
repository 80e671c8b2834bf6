WITH closed AS (
    SELECT make_timestamp((closing_time - 7201) * 1000000)::DATE AS trading_day,
           ceil(closing_time / 900)::BIGINT * 900 AS end_time, ticket, net_eur
    FROM ${real_ledger}
    WHERE cmd IN (0, 1) AND closing_time > 0
), steps AS (
    SELECT trading_day, epoch(trading_day)::BIGINT + 7200 + 900 * unnest(range(1, 97)) AS end_time
    FROM (SELECT DISTINCT trading_day FROM closed)
)
SELECT trading_day, to_timestamp(end_time) AS step_end, count(ticket) AS trade_count,
       0 - coalesce(fsum(net_eur), 0) AS step_pnl,
       sum(step_pnl) OVER (PARTITION BY trading_day ORDER BY end_time) AS running_pnl
FROM steps
LEFT JOIN closed USING (trading_day, end_time)
GROUP BY trading_day, end_time
