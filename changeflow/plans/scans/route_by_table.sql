SELECT 'NH_' || source_strings['table'] AS topic, coalesce(after_without_nulls, 'null') AS message
FROM oracle_changes
