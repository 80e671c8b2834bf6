SELECT (row_number() OVER (ORDER BY pnl_change, login))::INTEGER AS place,
       login, pnl_change, equity_eur
FROM ${account_pnl_daily}
WHERE pnl_change < 0
QUALIFY place <= 10
