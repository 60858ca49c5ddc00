WITH maintained AS (
    SELECT *, max(date::DATE) OVER () - date::DATE < 14 AS is_raw FROM (SELECT DISTINCT * FROM {{archive}})
),
maintained_again AS (
    SELECT *, max(date::DATE) OVER () - date::DATE < 14 AS is_raw
    FROM (SELECT * EXCLUDE (is_raw) FROM maintained WHERE is_raw UNION BY NAME FROM {{stream_archive_only}})
)
SELECT
    heure, jour, grp_identifiant,
    count(*) FILTER (is_raw) AS n_raw,
    count(*) FILTER (NOT is_raw) AS n_summarised,
    avg(disponibilite) AS moyenne_disponibilite
FROM (FROM maintained WHERE NOT is_raw UNION ALL BY NAME FROM maintained_again)
GROUP BY ALL
