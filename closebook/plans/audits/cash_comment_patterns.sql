WITH lowered AS (
    SELECT *,
           translate(coalesce(comment, ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM ${valued_ledger}
    WHERE cmd = 6
)
SELECT trim(regexp_replace(regexp_replace(text, '[0-9]+', '9', 'g'), '[ \t\r\n]+', ' ', 'g'), ' ')
           AS comment_pattern,
       kind <> 'deposits' AS is_adjustment,
       count(*) AS row_count,
       count(DISTINCT login) AS account_count,
       count(DISTINCT comment) AS spellings,
       min(ticket) AS first_ticket
FROM lowered
GROUP BY ALL
