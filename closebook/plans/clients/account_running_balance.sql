SELECT ticket, login, row_number() OVER lines AS line_number, amount::DOUBLE AS amount,
       (sum(coalesce(ledger.amount, 0)) OVER lines)::DOUBLE AS balance
FROM ${valued_ledger} AS ledger
WHERE cmd IN (0, 1, 6, 7) AND closing_time > 0
WINDOW lines AS (PARTITION BY login ORDER BY closing_time, ticket)
