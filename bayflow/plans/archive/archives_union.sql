SELECT 'main' AS origin, * FROM {{archive}}
UNION ALL BY NAME
SELECT 'standby' AS origin, * REPLACE (
    CASE WHEN regexp_full_match(heure, '[0-9]{1,2}') THEN heure::INTEGER END AS heure,
    CASE WHEN regexp_full_match(jour, '[0-9]{1,2}') THEN jour::INTEGER END AS jour
)
FROM {{standby}}
