SELECT currency, make_timestamp(epoch_us(quoted_at))::DATE AS rate_date,
       first(fx_to_eur ORDER BY quoted_at, tick_id) AS open_rate,
       max(fx_to_eur) AS high_rate,
       min(fx_to_eur) AS low_rate,
       last(fx_to_eur ORDER BY quoted_at, tick_id) AS close_rate
FROM rate_ticks
WHERE currency IS NOT NULL AND fx_to_eur > 0
GROUP BY ALL
