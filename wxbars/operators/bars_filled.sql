-- with: parsed_quotes, checked_quotes, price_bars
-- Forward fill, then backward fill from the next later value (reverse order).
SELECT market, timestamp,
       coalesce(last_value(WTI_Close IGNORE NULLS) OVER f, first_value(WTI_Close IGNORE NULLS) OVER b) AS WTI_Close,
       coalesce(last_value(WTI_Open IGNORE NULLS) OVER f, first_value(WTI_Open IGNORE NULLS) OVER b) AS WTI_Open,
       coalesce(last_value(WTI_High IGNORE NULLS) OVER f, first_value(WTI_High IGNORE NULLS) OVER b) AS WTI_High,
       coalesce(last_value(WTI_Low IGNORE NULLS) OVER f, first_value(WTI_Low IGNORE NULLS) OVER b) AS WTI_Low,
       coalesce(last_value(WTI_Volume IGNORE NULLS) OVER f, first_value(WTI_Volume IGNORE NULLS) OVER b) AS WTI_Volume,
       coalesce(last_value(WTI_Change_Percent IGNORE NULLS) OVER f,
                first_value(WTI_Change_Percent IGNORE NULLS) OVER b) AS WTI_Change_Percent
FROM price_bars
WINDOW f AS (PARTITION BY market ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       b AS (PARTITION BY market ORDER BY timestamp ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
