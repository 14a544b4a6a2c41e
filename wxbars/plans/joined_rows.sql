-- with: parsed_quotes, checked_quotes, price_bars, bar_indicators, distinct_messages, message_cells, file_dates, weather_wide, weather_rows
-- Priced days with indicators joined to complete weather files of the same market and date.
SELECT p.market, p.timestamp, p.WTI_Close, p.WTI_Open, p.WTI_High, p.WTI_Low, p.WTI_Volume,
       p.WTI_Change_Percent, p.price_sma_20, p.price_rsi, p.price_range,
       w.temp_surface, w.temp_500, w.wind_u_10m, w.wind_v_10m, w.wind_u_500, w.wind_v_500,
       w.msl_surface, w.humidity_700, w.max_wind_surface, w.max_wind_500, w.source_file
FROM bar_indicators p JOIN weather_rows w ON w.market = p.market AND w.date = p.timestamp
