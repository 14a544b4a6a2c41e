-- with: parsed_quotes, checked_quotes, price_bars, bar_indicators
SELECT market, timestamp, price_rsi FROM bar_indicators
