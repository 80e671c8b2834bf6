WITH nights AS (
    SELECT effective_date, regulator, ib_vs_retail, currency,
           max(closed_pnl::DECIMAL(28, 8) + open_pnl::DECIMAL(28, 8)) AS total
    FROM segment_history
    GROUP BY ALL
), night_before AS (
    SELECT * REPLACE (effective_date + 1 AS effective_date) FROM nights
)
SELECT effective_date, regulator, ib_vs_retail, currency,
       nights.total::DOUBLE AS client_total,
       (night_before.total - nights.total)::DOUBLE AS broker_day_pnl,
       sum(broker_day_pnl) OVER (
           PARTITION BY regulator, ib_vs_retail, currency, date_trunc('month', effective_date)
           ORDER BY effective_date
       ) AS broker_month_pnl
FROM nights
LEFT JOIN night_before USING (effective_date, regulator, ib_vs_retail, currency)
