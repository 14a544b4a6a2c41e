-- with: parsed_quotes, checked_quotes, price_bars, bar_indicators, distinct_messages, message_cells, file_dates, weather_wide, weather_rows, joined_rows, feature_table
SELECT market, timestamp, source_file, measure, value FROM (
  UNPIVOT (SELECT market, timestamp, source_file, WTI_Close, temp_surface, WTI_Volume FROM feature_table)
  ON WTI_Close, temp_surface, WTI_Volume INTO NAME measure VALUE value
) u
UNION ALL
SELECT market, timestamp, source_file, m.measure, NULL
FROM feature_table, (VALUES ('WTI_Close'), ('temp_surface'), ('WTI_Volume')) m(measure)
WHERE (m.measure = 'WTI_Close' AND WTI_Close IS NULL)
   OR (m.measure = 'temp_surface' AND temp_surface IS NULL)
   OR (m.measure = 'WTI_Volume' AND WTI_Volume IS NULL)
