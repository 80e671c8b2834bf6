WITH nights AS (
    SELECT * EXCLUDE (effective_date), list(DISTINCT effective_date) AS dates
    FROM account_history
    GROUP BY ALL
)
SELECT unnest(list_sort([d FOR d IN dates IF NOT list_contains(dates, d - 1)])) AS valid_from,
       unnest(list_sort([d FOR d IN dates IF NOT list_contains(dates, d + 1)])) AS valid_to,
       * EXCLUDE (dates)
FROM nights
