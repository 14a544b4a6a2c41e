-- with: parsed_quotes, checked_quotes, price_bars, bar_indicators, distinct_messages, message_cells, file_dates, weather_wide, weather_rows, joined_rows, feature_table
, shifted AS (
  SELECT lag_WTI_Close, forecast_temp_surface,
         lag(WTI_Close) OVER w AS prev_close, lead(temp_surface) OVER w AS next_temp,
         row_number() OVER w AS rn, count(*) OVER (PARTITION BY market) AS n
  FROM feature_table WINDOW w AS (PARTITION BY market ORDER BY timestamp, source_file)
)
SELECT 'lag_WTI_Close' AS "check", count(*) FILTER (WHERE rn > 1) AS rows_checked,
       count(*) FILTER (WHERE rn > 1 AND lag_WTI_Close IS DISTINCT FROM prev_close) AS mismatches
FROM shifted
UNION ALL
SELECT 'forecast_temp_surface', count(*) FILTER (WHERE rn < n),
       count(*) FILTER (WHERE rn < n AND forecast_temp_surface IS DISTINCT FROM next_temp)
FROM shifted
