-- with: parsed_quotes, checked_quotes, price_bars, bar_indicators, distinct_messages, message_cells, file_dates, weather_wide, weather_rows, joined_rows, feature_table
, sizes AS (
  SELECT 'market' AS column_name, CAST(coalesce(sum(octet_length(encode(market))), 0) AS BIGINT) AS bytes FROM feature_table
  UNION ALL SELECT 'timestamp', 4 * count(timestamp) FROM feature_table
  UNION ALL SELECT column_name, 8 * count(x) FROM (
      UNPIVOT (SELECT * EXCLUDE (market, timestamp, source_file) FROM feature_table)
      ON COLUMNS(*) INTO NAME column_name VALUE x) d GROUP BY column_name
  UNION ALL SELECT 'source_file', CAST(coalesce(sum(octet_length(encode(source_file))), 0) AS BIGINT)
  FROM feature_table
)
SELECT column_name, CAST(bytes AS BIGINT) AS bytes, bytes / 1048576.0 AS mib FROM sizes
UNION ALL SELECT '*', CAST(sum(bytes) AS BIGINT), sum(bytes) / 1048576.0 FROM sizes
