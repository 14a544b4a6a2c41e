-- with: distinct_messages
-- Valid cells (neither NULL nor NaN) of every distinct message, one row per cell.
SELECT source_file, message_no, variable, x
FROM (SELECT source_file, message_no, variable, unnest(values) AS x FROM distinct_messages) c
WHERE x IS NOT NULL AND NOT isnan(x)
