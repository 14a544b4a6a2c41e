-- One row per (source_file, message_no); copies are identical.
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file, message_no) AS copy_no FROM grid_messages
) m WHERE copy_no = 1
