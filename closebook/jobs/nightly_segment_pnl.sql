SELECT DATE '2024-01-30' AS effective_date, regulator, ib_vs_retail, currency,
       coalesce(round(closed_pnl::DECIMAL(28, 2)), if(o.currency IS NULL, NULL, 0))::DOUBLE
           AS closed_pnl,
       coalesce(round(open_pnl::DECIMAL(28, 2)), if(c.currency IS NULL, NULL, 0))::DOUBLE
           AS open_pnl
FROM ${segment_closed_pnl} AS c
FULL JOIN ${segment_open_pnl} AS o USING (regulator, ib_vs_retail, currency)
