-- with: parsed_quotes, checked_quotes
SELECT market, ts AS timestamp, count(*) AS versions,
       max(close) FILTER (WHERE first_rank = 1) AS first_close,
       max(close) FILTER (WHERE last_rank = 1) AS final_close
FROM (
  SELECT *,
         row_number() OVER (PARTITION BY market, ts ORDER BY loaded_at, feed_file, line_no) AS first_rank,
         row_number() OVER (PARTITION BY market, ts
                            ORDER BY loaded_at DESC, feed_file DESC, line_no DESC) AS last_rank
  FROM checked_quotes WHERE reason IS NULL
) v
GROUP BY market, ts
HAVING count(*) >= 2
