-- with: parsed_quotes, checked_quotes, price_bars
SELECT market, timestamp,
       WTI_Close - lag(WTI_Close) OVER (PARTITION BY market ORDER BY timestamp) AS close_change
FROM price_bars
