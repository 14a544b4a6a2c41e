-- with: parsed_quotes, checked_quotes, price_bars, bar_indicators, distinct_messages, message_cells, file_dates, weather_wide, weather_rows, joined_rows, feature_table
SELECT market, timestamp, source_file,
       row_number() OVER (PARTITION BY market ORDER BY timestamp, source_file)
         > count(*) OVER (PARTITION BY market) - CAST(ceil(count(*) OVER (PARTITION BY market) / 5) AS BIGINT) AS is_test
FROM feature_table
