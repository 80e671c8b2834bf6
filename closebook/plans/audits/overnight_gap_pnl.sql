WITH closed AS (
    SELECT *, make_timestamp(closing_time * 1000000)::TIME AS time_of_day
    FROM ${real_ledger}
    WHERE cmd IN (0, 1) AND closing_time > 0
)
SELECT if(time_of_day > TIME '21:10', closing_date + 1, closing_date) AS trading_day,
       count(*) AS trade_count, count(DISTINCT login) AS account_count,
       coalesce(fsum(net_eur), 0) AS pnl_eur
FROM closed
WHERE time_of_day > TIME '21:10' OR time_of_day <= TIME '02:00'
GROUP BY ALL
