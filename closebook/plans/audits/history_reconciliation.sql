WITH both_sides AS (
    SELECT effective_date, regulator, ib_vs_retail, currency, true AS is_account,
           equity::DECIMAL(28, 8) - deposits::DECIMAL(28, 8) AS pnl
    FROM account_history
    WHERE effective_date IN (SELECT effective_date FROM segment_history)
    UNION ALL
    SELECT effective_date, regulator, ib_vs_retail, currency, false,
           closed_pnl::DECIMAL(28, 8) + open_pnl::DECIMAL(28, 8)
    FROM segment_history
    WHERE effective_date IN (SELECT effective_date FROM account_history)
)
SELECT effective_date, regulator, ib_vs_retail, currency,
       count(*) FILTER (is_account) AS account_rows,
       count(*) FILTER (NOT is_account) AS segment_rows,
       (sum(pnl) FILTER (is_account))::DOUBLE AS account_pnl,
       (sum(pnl) FILTER (NOT is_account))::DOUBLE AS segment_pnl,
       (sum(pnl) FILTER (is_account) - sum(pnl) FILTER (NOT is_account))::DOUBLE AS difference
FROM both_sides
GROUP BY ALL
