-- with: distinct_messages
SELECT source_file, message_no, variable, level, valid_time
FROM distinct_messages WHERE variable IN (SELECT variable FROM variable_catalog)
