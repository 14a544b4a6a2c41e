-- Every raw quote line with typed fields and its first failing field.
SELECT market, feed_file, line_no, quote_date, loaded_at,
       CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(d, '%m/%d/%Y') AS DATE) END AS ts,
       CASE WHEN regexp_full_match(p, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(p AS DOUBLE) END AS close,
       CASE WHEN regexp_full_match(o, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(o AS DOUBLE) END AS open_v,
       CASE WHEN regexp_full_match(h, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(h AS DOUBLE) END AS high_v,
       CASE WHEN regexp_full_match(l, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(l AS DOUBLE) END AS low_v,
       CASE WHEN regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?K?')
            THEN TRY_CAST(regexp_replace(v, 'K$', '') AS DOUBLE) * 1000.0 END AS vol_v,
       CASE WHEN regexp_full_match(c, '[+-]?[0-9]+(\.[0-9]+)?%?')
            THEN TRY_CAST(regexp_replace(c, '%$', '') AS DOUBLE) / 100.0 END AS change_v,
       o IS NULL AS o_null, h IS NULL AS h_null, l IS NULL AS l_null,
       v IS NULL AS v_null, c IS NULL AS c_null
FROM (
  SELECT *,
         regexp_replace(quote_date, '^\s+|\s+$', '', 'g') AS d,
         regexp_replace(price, '^\s+|\s+$', '', 'g') AS p,
         regexp_replace(open, '^\s+|\s+$', '', 'g') AS o,
         regexp_replace(high, '^\s+|\s+$', '', 'g') AS h,
         regexp_replace(low, '^\s+|\s+$', '', 'g') AS l,
         regexp_replace(vol, '^\s+|\s+$', '', 'g') AS v,
         regexp_replace(change_pct, '^\s+|\s+$', '', 'g') AS c
  FROM price_quotes
) raw
