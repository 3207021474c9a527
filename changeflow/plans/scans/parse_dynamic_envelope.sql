WITH named AS (
    SELECT msg_id, section, content, unnest(json_keys(content)) AS field
    FROM json_messages,
        (VALUES ('before', before), ('after', after), ('source', source)) AS t(section, content)
    WHERE feed = 'oracle'
)
SELECT msg_id, section, field,
    CASE
        WHEN json_type(content -> field) = 'VARCHAR' THEN 'string'
        WHEN json_type(content -> field) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(content -> field))
    END AS value_type,
    content ->> field AS value_text
FROM named
