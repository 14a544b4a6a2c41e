-- with: parsed_quotes, checked_quotes, price_bars, bar_indicators, distinct_messages, message_cells, file_dates, weather_wide, weather_rows, joined_rows, feature_table
SELECT market, timestamp, source_file, WTI_Close, temp_surface FROM feature_table
