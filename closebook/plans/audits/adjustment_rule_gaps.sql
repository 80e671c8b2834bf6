SELECT closing_month, currency, cmd, in_live, kind <> 'deposits' AS in_nightly,
       count(*) AS row_count, coalesce(sum(amount), 0)::DOUBLE AS amount
FROM ${real_ledger}
WHERE cmd IN (6, 7) AND closing_time > 0
GROUP BY ALL
