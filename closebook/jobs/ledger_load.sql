SELECT CASE WHEN cmd IS NULL OR cmd NOT BETWEEN 0 AND 7 THEN 'bad_cmd'
            WHEN closing_time IS NULL OR closing_time < 0 THEN 'bad_closing_time'
            WHEN amount IS NULL THEN 'missing_amount'
            WHEN login NOT IN (SELECT login FROM users) THEN 'unknown_login'
            ELSE 'accepted'
       END AS outcome,
       CASE WHEN closing_time > 0 THEN closing_month END AS closing_month,
       count(*) AS row_count,
       min(ticket) AS first_ticket,
       max(ticket) AS last_ticket
FROM ${valued_ledger}
GROUP BY 1, 2
