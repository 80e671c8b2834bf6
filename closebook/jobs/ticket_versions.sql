-- Every known version of every ticket, from the ledger and from the change feed.
SELECT *, false AS is_deleted, true AS in_ledger FROM trades
UNION ALL BY NAME
SELECT * EXCLUDE (arrived_at), false AS in_ledger FROM trade_changes
