WITH merged AS ${ledger_upsert}
SELECT * FROM (WITH trades AS (FROM merged) FROM ${live_account_pnl})
