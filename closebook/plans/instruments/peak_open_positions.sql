WITH spans AS (
    SELECT symbol, opening_time, closing_time, coalesce(volume, 0) AS volume
    FROM trades
    WHERE cmd IN (0, 1) AND symbol IS NOT NULL AND opening_time > 0
      AND (closing_time = 0 OR closing_time > opening_time)
), steps (symbol, moment, trade_step, volume_step) AS (
    SELECT symbol, opening_time, 1, volume FROM spans
    UNION ALL
    SELECT symbol, closing_time, -1, -volume FROM spans WHERE closing_time > 0
), levels AS (
    SELECT symbol, moment, sum(trade_step) OVER so_far AS held, sum(volume_step) OVER so_far AS size
    FROM steps
    WINDOW so_far AS (PARTITION BY symbol ORDER BY moment)
)
SELECT symbol,
       max(held)::BIGINT AS peak_trades,
       first(moment ORDER BY held DESC, moment) AS peak_trades_time,
       max(size)::BIGINT AS peak_volume,
       first(moment ORDER BY size DESC, moment) AS peak_volume_time
FROM levels
WHERE held > 0
GROUP BY symbol
