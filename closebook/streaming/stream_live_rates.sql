SELECT currency, tick_id, quoted_at, fx_to_eur
FROM rate_ticks
WHERE currency IS NOT NULL AND fx_to_eur > 0
QUALIFY row_number() OVER (PARTITION BY currency ORDER BY quoted_at DESC, tick_id DESC) = 1
