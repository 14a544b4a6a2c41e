-- with: parsed_quotes, checked_quotes, price_bars
-- 20-row average, 14-row RSI from simple means, daily range, row position.
SELECT market, timestamp, WTI_Close, WTI_Open, WTI_High, WTI_Low, WTI_Volume, WTI_Change_Percent,
       CASE WHEN count(WTI_Close) OVER w20 = 20 THEN avg(WTI_Close) OVER w20 END AS price_sma_20,
       CASE WHEN count(*) OVER w14 = 14
                 AND avg(gain) OVER w14 + avg(loss) OVER w14 <> 0
            THEN 100.0 * (avg(gain) OVER w14 / (avg(gain) OVER w14 + avg(loss) OVER w14)) END AS price_rsi,
       WTI_High - WTI_Low AS price_range,
       row_number() OVER (PARTITION BY market ORDER BY timestamp) - 1 AS row_index
FROM (
  SELECT *, CASE WHEN delta > 0 THEN delta ELSE 0.0 END AS gain,
            CASE WHEN delta < 0 THEN -delta ELSE 0.0 END AS loss
  FROM (SELECT *, WTI_Close - lag(WTI_Close) OVER (PARTITION BY market ORDER BY timestamp) AS delta
        FROM price_bars) d
) g
WINDOW w20 AS (PARTITION BY market ORDER BY timestamp ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w14 AS (PARTITION BY market ORDER BY timestamp ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
