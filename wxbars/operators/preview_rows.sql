-- with: parsed_quotes, checked_quotes, price_bars
SELECT market, timestamp, WTI_Close, WTI_Open, WTI_High, WTI_Low, WTI_Volume, WTI_Change_Percent
FROM (SELECT *, row_number() OVER (PARTITION BY market ORDER BY timestamp) AS rn FROM price_bars) b
WHERE rn <= 5
