-- with: parsed_quotes, checked_quotes, price_bars, bar_indicators, distinct_messages, message_cells, file_dates, weather_wide, weather_rows, joined_rows, feature_table
-- The numeric feature columns as (row, column_name, x) rows, NULLs dropped.
SELECT row_id, column_name, x FROM (
  UNPIVOT (SELECT row_number() OVER () AS row_id,
                  * EXCLUDE (market, timestamp, source_file) FROM feature_table)
  ON COLUMNS(* EXCLUDE (row_id)) INTO NAME column_name VALUE x
) v
