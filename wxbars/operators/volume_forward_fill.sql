-- with: parsed_quotes, checked_quotes, price_bars
SELECT market, timestamp,
       last_value(WTI_Volume IGNORE NULLS) OVER (PARTITION BY market ORDER BY timestamp
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS volume_filled
FROM price_bars
