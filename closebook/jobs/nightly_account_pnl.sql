SELECT DATE '2024-01-30' AS effective_date, *
FROM ${account_statement}
WHERE abs(equity::DECIMAL(28, 8)) > 0.1
