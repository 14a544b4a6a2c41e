-- with: distinct_messages, message_cells, file_dates, weather_wide
-- Complete files only, with the two wind speeds.
SELECT * FROM (
  SELECT *, sqrt(wind_u_10m * wind_u_10m + wind_v_10m * wind_v_10m) AS max_wind_surface,
            sqrt(wind_u_500 * wind_u_500 + wind_v_500 * wind_v_500) AS max_wind_500
  FROM weather_wide
) w
WHERE temp_surface IS NOT NULL AND temp_500 IS NOT NULL AND wind_u_10m IS NOT NULL
  AND wind_v_10m IS NOT NULL AND wind_u_500 IS NOT NULL AND wind_v_500 IS NOT NULL
  AND msl_surface IS NOT NULL AND humidity_700 IS NOT NULL
