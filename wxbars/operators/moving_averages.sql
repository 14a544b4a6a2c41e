-- with: parsed_quotes, checked_quotes, price_bars
SELECT market, timestamp,
       CASE WHEN count(WTI_Close) OVER w5 = 5 THEN avg(WTI_Close) OVER w5 END AS sma_5,
       CASE WHEN count(WTI_Close) OVER w20 = 20 THEN avg(WTI_Close) OVER w20 END AS sma_20
FROM price_bars
WINDOW w5 AS (PARTITION BY market ORDER BY timestamp ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       w20 AS (PARTITION BY market ORDER BY timestamp ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
