-- with: parsed_quotes, checked_quotes, price_bars, bar_indicators, distinct_messages, message_cells, file_dates, weather_wide, weather_rows, joined_rows, feature_table
SELECT p.market, count(*) AS priced_days,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM weather_rows w
                                      WHERE w.market = p.market AND w.date = p.timestamp)) AS matched_days,
       count(*) - count(*) FILTER (WHERE EXISTS (SELECT 1 FROM weather_rows w
                                      WHERE w.market = p.market AND w.date = p.timestamp)) AS unmatched_days,
       (SELECT count(*) FROM feature_table f WHERE f.market = p.market) AS feature_rows
FROM price_bars p
WHERE p.timestamp BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY p.market
