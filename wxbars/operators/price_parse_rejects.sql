-- with: parsed_quotes, checked_quotes
SELECT market, feed_file, line_no, quote_date, reason
FROM checked_quotes WHERE reason IS NOT NULL
