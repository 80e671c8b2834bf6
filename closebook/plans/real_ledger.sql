-- The ledger rows of real accounts, with their segment and their net amount in EUR.
SELECT *, net::DOUBLE / fx_to_eur AS net_eur
FROM ${valued_ledger}
JOIN ${real_accounts} USING (login)
