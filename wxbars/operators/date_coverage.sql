-- with: parsed_quotes, checked_quotes
SELECT market, min(ts) AS first_date, max(ts) AS last_date,
       count(*) AS rows, count(DISTINCT ts) AS distinct_dates
FROM checked_quotes WHERE reason IS NULL
GROUP BY market
