-- with: parsed_quotes, checked_quotes, price_bars
SELECT * FROM price_bars
