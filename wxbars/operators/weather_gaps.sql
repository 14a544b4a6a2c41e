-- with: distinct_messages, message_cells, file_dates
SELECT f.source_file, f.market, v.variable,
       CASE WHEN NOT EXISTS (SELECT 1 FROM distinct_messages m
                             WHERE m.source_file = f.source_file AND m.variable = v.variable)
            THEN 'absent' ELSE 'no_valid_cells' END AS reason
FROM file_dates f, variable_catalog v
WHERE NOT EXISTS (SELECT 1 FROM message_cells c
                  WHERE c.source_file = f.source_file AND c.variable = v.variable)
