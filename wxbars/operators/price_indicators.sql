-- with: parsed_quotes, checked_quotes, price_bars, bar_indicators
SELECT * FROM bar_indicators
