-- with: distinct_messages, file_dates
SELECT market, file_date, count(*) AS files FROM file_dates GROUP BY ALL HAVING count(*) >= 2
