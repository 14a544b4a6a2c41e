-- with: parsed_quotes, checked_quotes, price_bars, bar_indicators, distinct_messages, message_cells, file_dates, weather_wide, weather_rows, joined_rows, feature_table
SELECT position, column_name, data_type, non_null, (SELECT count(*) FROM feature_table) AS rows
FROM (
  SELECT c.position, c.column_name, c.data_type,
         (SELECT count(v.x) FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM feature_table) ON COLUMNS(*) INTO NAME column_name VALUE x) v WHERE v.column_name = c.column_name) AS non_null
  FROM (VALUES (1, 'market', 'string'), (2, 'timestamp', 'date'), (3, 'WTI_Close', 'double'),
               (4, 'WTI_Open', 'double'), (5, 'WTI_High', 'double'), (6, 'WTI_Low', 'double'),
               (7, 'WTI_Volume', 'double'), (8, 'WTI_Change_Percent', 'double'),
               (9, 'price_sma_20', 'double'), (10, 'price_rsi', 'double'),
               (11, 'price_range', 'double'), (12, 'temp_surface', 'double'),
               (13, 'temp_500', 'double'), (14, 'wind_u_10m', 'double'),
               (15, 'wind_v_10m', 'double'), (16, 'wind_u_500', 'double'),
               (17, 'wind_v_500', 'double'), (18, 'msl_surface', 'double'),
               (19, 'humidity_700', 'double'), (20, 'max_wind_surface', 'double'),
               (21, 'max_wind_500', 'double'), (22, 'lag_WTI_Close', 'double'),
               (23, 'lag_volume', 'double'), (24, 'lag_temp_surface', 'double'),
               (25, 'lag_max_wind_surface', 'double'), (26, 'forecast_temp_surface', 'double'),
               (27, 'source_file', 'string')) c(position, column_name, data_type)
) p
