WITH keyed AS (
    SELECT *, if(op = 'd', before_integers['ID'], after_integers['ID']) AS id
    FROM oracle_changes
    WHERE full_name = 'ORCL.ODS.DZ_ASSET' AND id IS NOT NULL
), since_reset AS (
    SELECT * FROM keyed
    QUALIFY op <> 'd'
        AND log_order >= coalesce(max(log_order) FILTER (op <> 'u') OVER (PARTITION BY id), [])
)
SELECT id,
    last(after_strings['LABEL'] ORDER BY log_order) FILTER (json_exists(after, 'LABEL')) AS label,
    last(after_integers['HOLDER_ID'] ORDER BY log_order)
        FILTER (json_exists(after, 'HOLDER_ID')) AS holder_id,
    last(after_strings['STATUS'] ORDER BY log_order) FILTER (json_exists(after, 'STATUS')) AS status
FROM since_reset
GROUP BY id
