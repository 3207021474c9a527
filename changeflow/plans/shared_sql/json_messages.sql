-- The messages of both feeds. doc, before, after and source are null unless they are objects.
-- Each *_integers and *_strings map holds just the members of that JSON type.
WITH delivered AS (
    SELECT 'mysql' AS feed, * FROM mysql_feed
    UNION ALL BY NAME
    SELECT 'oracle' AS feed, * FROM oracle_feed
), documents AS (
    SELECT *, if(json_type(try_cast(payload AS JSON)) = 'OBJECT', payload, NULL)::JSON AS doc
    FROM delivered
), sections AS (
    SELECT *,
        if(json_type(doc -> 'before') = 'OBJECT', doc -> 'before', NULL) AS before,
        if(json_type(doc -> 'after') = 'OBJECT', doc -> 'after', NULL) AS after,
        if(json_type(doc -> 'source') = 'OBJECT', doc -> 'source', NULL) AS source
    FROM documents
), members AS (
    SELECT *, [
        [{'name': k, 'value': object -> k} FOR k IN list_sort(json_keys(object))]
        FOR object IN [before, after, source]
    ] AS pairs
    FROM sections
), typed AS (
    SELECT *,
        [
            map_from_entries([
                (m.name, try_cast(m.value AS BIGINT))
                FOR m IN object IF json_type(m.value) LIKE '%BIGINT'
            ])
            FOR object IN pairs
        ] AS integers,
        [
            map_from_entries([
                (m.name, m.value ->> '$') FOR m IN object IF json_type(m.value) = 'VARCHAR'
            ])
            FOR object IN pairs
        ] AS strings,
        [to_json(map_from_entries(object))::VARCHAR FOR object IN pairs] AS whole,
        [
            to_json(map_from_entries([m FOR m IN object IF json_type(m.value) <> 'NULL']))::VARCHAR
            FOR object IN pairs
        ] AS filled
    FROM members
)
SELECT * EXCLUDE (pairs, integers, strings, whole, filled),
    if(json_type(doc -> 'op') = 'VARCHAR', doc ->> 'op', NULL) AS op,
    if(json_type(doc -> 'ddl') = 'VARCHAR', doc ->> 'ddl', NULL) AS ddl,
    integers[1] AS before_integers, integers[2] AS after_integers, integers[3] AS source_integers,
    strings[1] AS before_strings, strings[2] AS after_strings, strings[3] AS source_strings,
    whole[1] AS before_json, whole[2] AS after_json,
    filled[1] AS before_without_nulls, filled[2] AS after_without_nulls
FROM typed
