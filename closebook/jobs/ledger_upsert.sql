SELECT * EXCLUDE (is_deleted, in_ledger)
FROM ${ticket_versions}
QUALIFY row_number() OVER (PARTITION BY ticket ORDER BY version DESC, in_ledger DESC) = 1
    AND NOT is_deleted
