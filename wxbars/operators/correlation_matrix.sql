-- with: parsed_quotes, checked_quotes, price_bars, bar_indicators, distinct_messages, message_cells, file_dates, weather_wide, weather_rows, joined_rows, feature_table, feature_values
-- Pairs of present values in the same row, then r = Sxy / sqrt(Sxx * Syy).
SELECT c.a AS col_a, c.b AS col_b,
       CASE WHEN count(p.x) >= 2 AND regr_sxx(p.y, p.x) > 0 AND regr_syy(p.y, p.x) > 0
            THEN CASE WHEN c.a = c.b THEN 1.0
                      ELSE regr_sxy(p.y, p.x) / sqrt(regr_sxx(p.y, p.x) * regr_syy(p.y, p.x)) END
       END AS r
FROM (SELECT DISTINCT a.column_name AS a, b.column_name AS b
      FROM feature_values a, feature_values b) c
LEFT JOIN (SELECT u.column_name AS a, v.column_name AS b, u.x, v.x AS y
           FROM feature_values u JOIN feature_values v USING (row_id)) p
  ON p.a = c.a AND p.b = c.b
GROUP BY c.a, c.b
