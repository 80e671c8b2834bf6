WITH closed AS (
    SELECT strftime(closing_month, '%Y-%m') AS m, regulator AS r, ib_vs_retail AS i, currency AS c,
           login, net_eur
    FROM ${real_ledger}
    WHERE cmd IN (0, 1) AND closing_time > 0
)
SELECT coalesce(m, '*') AS closing_month, coalesce(r, '*') AS regulator,
       coalesce(i, '*') AS ib_vs_retail, coalesce(c, '*') AS currency,
       count(*) AS trade_count, count(DISTINCT login) AS account_count,
       coalesce(fsum(net_eur), 0) AS pnl_eur
FROM closed
GROUP BY CUBE (m, r, i, c)
HAVING count(*) > 0
