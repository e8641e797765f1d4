-- uses: service_calls
WITH RECURSIVE nodes AS (
    SELECT feed, call_id, called_at, '' AS path, try_cast(body AS JSON) AS node
    FROM service_calls
    WHERE http_status = 200 AND json_type(try_cast(body AS JSON)) = 'OBJECT'
    UNION ALL
    SELECT feed, call_id, called_at,
        path || coalesce('.' || unnest(json_keys(node)), '[]'),
        unnest(if(json_type(node) = 'OBJECT', node -> '$.*', node -> '$[*]'))
    FROM nodes
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT feed, path[2:] AS key_path,
    CASE coalesce(json_type(node), 'NULL')
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        ELSE 'number'
    END AS json_kind,
    count(*) AS leaf_count, count(DISTINCT call_id) AS document_count,
    min(called_at) AS first_seen, max(called_at) AS last_seen
FROM nodes
WHERE coalesce(json_type(node), 'NULL') NOT IN ('OBJECT', 'ARRAY')
GROUP BY ALL
