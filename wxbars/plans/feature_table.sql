-- with: parsed_quotes, checked_quotes, price_bars, bar_indicators, distinct_messages, message_cells, file_dates, weather_wide, weather_rows, joined_rows
-- Rows in the date window, shifted per market, then every column filled forward and backward.
SELECT market, timestamp,
       coalesce(last_value(WTI_Close IGNORE NULLS) OVER f, first_value(WTI_Close IGNORE NULLS) OVER b) AS WTI_Close,
       coalesce(last_value(WTI_Open IGNORE NULLS) OVER f, first_value(WTI_Open IGNORE NULLS) OVER b) AS WTI_Open,
       coalesce(last_value(WTI_High IGNORE NULLS) OVER f, first_value(WTI_High IGNORE NULLS) OVER b) AS WTI_High,
       coalesce(last_value(WTI_Low IGNORE NULLS) OVER f, first_value(WTI_Low IGNORE NULLS) OVER b) AS WTI_Low,
       coalesce(last_value(WTI_Volume IGNORE NULLS) OVER f, first_value(WTI_Volume IGNORE NULLS) OVER b) AS WTI_Volume,
       coalesce(last_value(WTI_Change_Percent IGNORE NULLS) OVER f, first_value(WTI_Change_Percent IGNORE NULLS) OVER b) AS WTI_Change_Percent,
       coalesce(last_value(price_sma_20 IGNORE NULLS) OVER f, first_value(price_sma_20 IGNORE NULLS) OVER b) AS price_sma_20,
       coalesce(last_value(price_rsi IGNORE NULLS) OVER f, first_value(price_rsi IGNORE NULLS) OVER b) AS price_rsi,
       coalesce(last_value(price_range IGNORE NULLS) OVER f, first_value(price_range IGNORE NULLS) OVER b) AS price_range,
       coalesce(last_value(temp_surface IGNORE NULLS) OVER f, first_value(temp_surface IGNORE NULLS) OVER b) AS temp_surface,
       coalesce(last_value(temp_500 IGNORE NULLS) OVER f, first_value(temp_500 IGNORE NULLS) OVER b) AS temp_500,
       coalesce(last_value(wind_u_10m IGNORE NULLS) OVER f, first_value(wind_u_10m IGNORE NULLS) OVER b) AS wind_u_10m,
       coalesce(last_value(wind_v_10m IGNORE NULLS) OVER f, first_value(wind_v_10m IGNORE NULLS) OVER b) AS wind_v_10m,
       coalesce(last_value(wind_u_500 IGNORE NULLS) OVER f, first_value(wind_u_500 IGNORE NULLS) OVER b) AS wind_u_500,
       coalesce(last_value(wind_v_500 IGNORE NULLS) OVER f, first_value(wind_v_500 IGNORE NULLS) OVER b) AS wind_v_500,
       coalesce(last_value(msl_surface IGNORE NULLS) OVER f, first_value(msl_surface IGNORE NULLS) OVER b) AS msl_surface,
       coalesce(last_value(humidity_700 IGNORE NULLS) OVER f, first_value(humidity_700 IGNORE NULLS) OVER b) AS humidity_700,
       coalesce(last_value(max_wind_surface IGNORE NULLS) OVER f, first_value(max_wind_surface IGNORE NULLS) OVER b) AS max_wind_surface,
       coalesce(last_value(max_wind_500 IGNORE NULLS) OVER f, first_value(max_wind_500 IGNORE NULLS) OVER b) AS max_wind_500,
       coalesce(last_value(lag_WTI_Close IGNORE NULLS) OVER f, first_value(lag_WTI_Close IGNORE NULLS) OVER b) AS lag_WTI_Close,
       coalesce(last_value(lag_volume IGNORE NULLS) OVER f, first_value(lag_volume IGNORE NULLS) OVER b) AS lag_volume,
       coalesce(last_value(lag_temp_surface IGNORE NULLS) OVER f, first_value(lag_temp_surface IGNORE NULLS) OVER b) AS lag_temp_surface,
       coalesce(last_value(lag_max_wind_surface IGNORE NULLS) OVER f, first_value(lag_max_wind_surface IGNORE NULLS) OVER b) AS lag_max_wind_surface,
       coalesce(last_value(forecast_temp_surface IGNORE NULLS) OVER f, first_value(forecast_temp_surface IGNORE NULLS) OVER b) AS forecast_temp_surface,
       source_file
FROM (
  SELECT *, lag(WTI_Close) OVER s AS lag_WTI_Close, lag(WTI_Volume) OVER s AS lag_volume,
         lag(temp_surface) OVER s AS lag_temp_surface,
         lag(max_wind_surface) OVER s AS lag_max_wind_surface,
         lead(temp_surface) OVER s AS forecast_temp_surface
  FROM joined_rows
  WHERE timestamp BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
  WINDOW s AS (PARTITION BY market ORDER BY timestamp, source_file)
) shifted
WINDOW f AS (PARTITION BY market ORDER BY timestamp, source_file
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       b AS (PARTITION BY market ORDER BY timestamp, source_file
             ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
