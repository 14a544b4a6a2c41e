-- with: parsed_quotes, checked_quotes, price_bars
SELECT market, timestamp,
       lag(WTI_Close) OVER w AS lag_WTI_Close, lag(WTI_Volume) OVER w AS lag_volume
FROM price_bars
WINDOW w AS (PARTITION BY market ORDER BY timestamp)
