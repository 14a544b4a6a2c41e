-- with: distinct_messages
SELECT source_file, variable, count(*) AS messages,
       count(*) FILTER (WHERE values IS NULL) AS null_arrays,
       coalesce(sum(len(values)), 0) AS cells,
       coalesce(sum(len(list_filter(values, lambda x: x IS NULL OR isnan(x)))), 0) AS masked_cells,
       count(DISTINCT (grid_rows, grid_cols)) AS shapes
FROM distinct_messages
GROUP BY source_file, variable
