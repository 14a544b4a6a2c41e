SELECT column_name, null_count FROM (
  UNPIVOT (
    SELECT count(*) - count(market) AS market, count(*) - count(feed_file) AS feed_file,
           count(*) - count(line_no) AS line_no, count(*) - count(quote_date) AS quote_date,
           count(*) - count(price) AS price, count(*) - count(open) AS open,
           count(*) - count(high) AS high, count(*) - count(low) AS low,
           count(*) - count(vol) AS vol, count(*) - count(change_pct) AS change_pct,
           count(*) - count(loaded_at) AS loaded_at
    FROM price_quotes
  ) ON COLUMNS(*) INTO NAME column_name VALUE null_count
)
