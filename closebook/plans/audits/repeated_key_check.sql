SELECT 'instruments' AS table_name, symbol AS key_text,
       count(*) AS row_count, count(DISTINCT t) AS distinct_rows
FROM instruments t WHERE symbol IS NOT NULL GROUP BY symbol HAVING count(*) > 1
UNION ALL
SELECT 'account_mappings', login::VARCHAR, count(*), count(DISTINCT t)
FROM account_mappings t GROUP BY login HAVING count(*) > 1
UNION ALL
SELECT 'account_history', concat_ws('|', effective_date, login), count(*), count(DISTINCT t)
FROM account_history t GROUP BY effective_date, login HAVING count(*) > 1
UNION ALL
SELECT 'segment_history', concat_ws('|', effective_date, regulator, ib_vs_retail, currency),
       count(*), count(DISTINCT t)
FROM segment_history t GROUP BY effective_date, regulator, ib_vs_retail, currency
HAVING count(*) > 1
