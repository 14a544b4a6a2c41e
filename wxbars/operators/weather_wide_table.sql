-- with: distinct_messages, message_cells, file_dates, weather_wide
SELECT * FROM weather_wide
