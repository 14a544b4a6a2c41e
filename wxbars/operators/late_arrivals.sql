-- with: distinct_messages, file_dates
SELECT f.market, count(*) AS files,
       count(*) FILTER (WHERE delay_hours > 48) AS late_files,
       max(delay_hours) AS max_delay_hours
FROM (
  SELECT f.source_file, f.market,
         epoch_us(a.arrival - CAST(f.file_date AS TIMESTAMP)) / 3600000000.0 AS delay_hours
  FROM file_dates f
  JOIN (SELECT source_file, min(ingested_at) AS arrival FROM grid_messages GROUP BY ALL) a
    USING (source_file)
) f
GROUP BY f.market
