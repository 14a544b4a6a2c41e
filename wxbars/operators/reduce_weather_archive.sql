-- with: distinct_messages, message_cells, file_dates, weather_wide, weather_rows
SELECT * FROM weather_rows
