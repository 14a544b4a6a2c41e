-- with: parsed_quotes
-- Distinct raw lines with the reason they are rejected (NULL when accepted).
SELECT DISTINCT *,
       CASE WHEN ts IS NULL THEN 'bad_date'
            WHEN NOT o_null AND open_v IS NULL THEN 'bad_open'
            WHEN NOT h_null AND high_v IS NULL THEN 'bad_high'
            WHEN NOT l_null AND low_v IS NULL THEN 'bad_low'
            WHEN NOT v_null AND vol_v IS NULL THEN 'bad_volume'
            WHEN NOT c_null AND change_v IS NULL THEN 'bad_change' END AS reason
FROM parsed_quotes
