-- with: distinct_messages, message_cells, file_dates, weather_wide, weather_rows
SELECT source_file, market, date,
       lead(temp_surface) OVER (PARTITION BY market ORDER BY date, source_file) AS forecast_temp_surface
FROM weather_rows
