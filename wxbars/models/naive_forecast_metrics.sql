-- with: parsed_quotes, checked_quotes, price_bars, bar_indicators, distinct_messages, message_cells, file_dates, weather_wide, weather_rows, joined_rows, feature_table
SELECT market, count(*) AS n, avg(power(WTI_Close - lag_WTI_Close, 2)) AS mse,
       sqrt(avg(power(WTI_Close - lag_WTI_Close, 2))) AS rmse,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN sum(power(WTI_Close - m, 2)) = 0
              THEN CASE WHEN sum(power(WTI_Close - lag_WTI_Close, 2)) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum(power(WTI_Close - lag_WTI_Close, 2)) / sum(power(WTI_Close - m, 2)) END AS r2
FROM (SELECT *, avg(WTI_Close) OVER (PARTITION BY market) AS m FROM feature_table
      WHERE WTI_Close IS NOT NULL AND lag_WTI_Close IS NOT NULL) f
GROUP BY market
