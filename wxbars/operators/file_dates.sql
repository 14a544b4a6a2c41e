-- with: distinct_messages
-- Market and date of every file's lowest-numbered message.
SELECT source_file, market, CAST(valid_time AS DATE) AS file_date
FROM (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY message_no) AS rn
      FROM distinct_messages) f
WHERE rn = 1
