-- with: parsed_quotes, checked_quotes, price_bars, bar_indicators, distinct_messages, message_cells, file_dates, weather_wide, weather_rows, joined_rows, feature_table
SELECT market, feature, count(x) FILTER (WHERE y IS NOT NULL) AS n,
       CASE WHEN regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
            THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS r
FROM (
  SELECT market, WTI_Close AS y, feature, x FROM (
    UNPIVOT (SELECT market, WTI_Close, temp_surface, temp_500, wind_u_10m, wind_v_10m,
                    wind_u_500, wind_v_500, msl_surface, humidity_700, max_wind_surface,
                    max_wind_500 FROM feature_table)
    ON temp_surface, temp_500, wind_u_10m, wind_v_10m, wind_u_500, wind_v_500, msl_surface,
       humidity_700, max_wind_surface, max_wind_500
    INTO NAME feature VALUE x
  ) u
) p
GROUP BY market, feature
