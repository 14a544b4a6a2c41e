-- with: parsed_quotes, checked_quotes, price_bars, bar_indicators, distinct_messages, message_cells, file_dates, weather_wide, weather_rows, joined_rows, feature_table, feature_values
SELECT b.column_name, b.bin, b.a + (b.bin - 1) * (b.b - b.a) / 20.0 AS lower,
       b.a + b.bin * (b.b - b.a) / 20.0 AS upper,
       (SELECT count(*) FROM feature_values v
        WHERE v.column_name = b.column_name
          AND least(20, CAST(floor(20.0 * (v.x - b.a) / (b.b - b.a)) AS INTEGER) + 1) = b.bin) AS count
FROM (
  SELECT column_name, bin,
         CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS a,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS b
  FROM feature_values, range(1, 21) t(bin)
  WHERE column_name IN ('WTI_Close', 'temp_surface')
  GROUP BY column_name, bin
) b
