WITH states AS (
    SELECT * EXCLUDE (in_ledger) FROM ${ticket_versions}
    QUALIFY row_number() OVER (PARTITION BY ticket, version ORDER BY in_ledger DESC) = 1
), spanned AS (
    SELECT *, (SELECT min(record_time) FROM states AS higher
               WHERE higher.ticket = own.ticket AND higher.version > own.version) AS superseded_time
    FROM states AS own
)
SELECT * EXCLUDE (is_deleted) FROM spanned
WHERE NOT is_deleted AND (superseded_time IS NULL OR superseded_time > record_time)
