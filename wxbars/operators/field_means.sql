-- with: distinct_messages, message_cells
SELECT m.source_file, m.variable, m.messages, coalesce(c.cells, 0) AS cells, c.mean
FROM (SELECT source_file, variable, count(*) AS messages FROM distinct_messages GROUP BY ALL) m
LEFT JOIN (SELECT source_file, variable, count(*) AS cells, avg(x) AS mean
           FROM message_cells GROUP BY ALL) c
  ON c.source_file = m.source_file AND c.variable = m.variable
