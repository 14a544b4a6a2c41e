-- with: parsed_quotes, checked_quotes
-- The winning accepted line per market and date, renamed to bar columns.
SELECT market, ts AS timestamp, close AS WTI_Close, open_v AS WTI_Open, high_v AS WTI_High,
       low_v AS WTI_Low, vol_v AS WTI_Volume, change_v AS WTI_Change_Percent
FROM (
  SELECT *, row_number() OVER (PARTITION BY market, ts
                               ORDER BY loaded_at DESC, feed_file DESC, line_no DESC) AS rn
  FROM checked_quotes WHERE reason IS NULL
) ranked
WHERE rn = 1
