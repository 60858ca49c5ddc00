WITH documents AS MATERIALIZED (
    SELECT ("partition", "offset") AS message, "timestamp", {{json_object(payload)}} AS document FROM {{messages}}
),
top_level AS (
    SELECT message, "timestamp", unnest(map_entries({{json_members(document)}}), max_depth := 2) FROM documents
),
locations AS MATERIALIZED (SELECT message, "timestamp", value AS location FROM top_level WHERE key = 'location'),
nested AS (SELECT message, "timestamp", unnest(map_entries({{json_members(location)}}), max_depth := 2) FROM locations),
members AS (SELECT * FROM top_level UNION ALL SELECT message, "timestamp", 'location.' || key, value FROM nested)
SELECT
    key AS field,
    CASE coalesce(json_type(value), 'NULL')
        WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
        ELSE if(regexp_full_match(value::VARCHAR, '-?\d+'), 'integer', 'decimal')
    END AS json_type,
    count(DISTINCT message) AS n_messages,
    min("timestamp") AS first_seen,
    max("timestamp") AS last_seen,
    key IN (
        'grp_identifiant', 'grp_nom', 'grp_statut', 'grp_disponible', 'grp_exploitation', 'grp_complet',
        'grp_horodatage', 'idobj', 'location', 'disponibilite', 'location.lon', 'location.lat'
    ) AS declared
FROM members
GROUP BY ALL
