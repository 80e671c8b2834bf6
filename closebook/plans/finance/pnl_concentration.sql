WITH results AS (
    SELECT login, round(fsum(net_eur)::DECIMAL(28, 8), 2) AS result
    FROM ${real_ledger}
    WHERE cmd IN (0, 1) AND closing_time >= 0 AND net_eur IS NOT NULL
    GROUP BY login
), banded AS (
    SELECT result,
           ((100 * row_number() OVER (ORDER BY result, login) - 1) // count(*) OVER () + 1)::INTEGER
               AS band
    FROM results
)
SELECT band, count(*) AS account_count, min(result)::DOUBLE AS lowest_pnl,
       max(result)::DOUBLE AS highest_pnl, sum(result)::DOUBLE AS band_pnl,
       (sum(sum(result)) OVER (ORDER BY band))::DOUBLE AS cumulative_pnl
FROM banded
GROUP BY band
