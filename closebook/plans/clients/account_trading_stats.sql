SELECT login, count(*) AS trade_count,
       count(*) FILTER (net > 0) AS win_count,
       count(*) FILTER (net < 0) AS loss_count,
       coalesce(sum(net) FILTER (net > 0), 0)::DOUBLE AS gross_profit,
       coalesce(sum(net) FILTER (net < 0), 0)::DOUBLE AS gross_loss,
       median(closing_time - opening_time) FILTER (closing_time >= opening_time) AS median_hold,
       length(list_max(string_split(
           string_agg(if(net < 0, 'L', ' '), '' ORDER BY closing_time, ticket), ' '
       ))) AS longest_losing_streak
FROM ${valued_ledger}
WHERE cmd IN (0, 1) AND closing_time > 0 AND net IS NOT NULL
GROUP BY login
