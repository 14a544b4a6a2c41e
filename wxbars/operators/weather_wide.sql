-- with: distinct_messages, message_cells, file_dates
-- One row per file: its date and the mean of each catalog variable.
SELECT f.source_file, f.market, f.file_date AS date,
       max(mean) FILTER (WHERE c.variable = '2 metre temperature') AS temp_surface,
       max(mean) FILTER (WHERE c.variable = 'Temperature') AS temp_500,
       max(mean) FILTER (WHERE c.variable = '10 metre U wind component') AS wind_u_10m,
       max(mean) FILTER (WHERE c.variable = '10 metre V wind component') AS wind_v_10m,
       max(mean) FILTER (WHERE c.variable = 'U component of wind') AS wind_u_500,
       max(mean) FILTER (WHERE c.variable = 'V component of wind') AS wind_v_500,
       max(mean) FILTER (WHERE c.variable = 'Mean sea level pressure') AS msl_surface,
       max(mean) FILTER (WHERE c.variable = 'Specific humidity') AS humidity_700
FROM file_dates f
LEFT JOIN (SELECT source_file, variable, avg(x) AS mean FROM message_cells
           WHERE variable IN (SELECT variable FROM variable_catalog) GROUP BY ALL) c
  ON c.source_file = f.source_file
GROUP BY f.source_file, f.market, f.file_date
