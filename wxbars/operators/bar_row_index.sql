-- with: parsed_quotes, checked_quotes, price_bars
SELECT b.market, b.timestamp,
       (SELECT count(*) FROM price_bars e WHERE e.market = b.market AND e.timestamp < b.timestamp) AS row_index
FROM price_bars b
