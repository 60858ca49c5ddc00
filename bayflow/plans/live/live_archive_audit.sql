WITH archived AS (
    SELECT grp_identifiant, date, grp_statut, grp_disponible, grp_exploitation, disponibilite FROM {{due_in_live}}
),
stored AS (SELECT grp_identifiant, date, grp_statut, grp_disponible, grp_exploitation, disponibilite FROM {{live}}),
minutes AS (
    SELECT grp_identifiant, date, list(DISTINCT side ORDER BY side) AS sides
    FROM (
        SELECT *, 'archive' AS side FROM archived
        UNION ALL SELECT *, 'live' FROM stored
        UNION ALL SELECT *, 'match' FROM (FROM archived INTERSECT FROM stored)
    )
    GROUP BY ALL
)
SELECT
    grp_identifiant,
    date::DATE AS day,
    count(*) FILTER (sides = ['archive', 'live', 'match']) AS n_matched,
    count(*) FILTER (sides = ['archive', 'live']) AS n_differing,
    count(*) FILTER (sides = ['live']) AS n_only_live,
    count(*) FILTER (sides = ['archive']) AS n_only_archive
FROM minutes
GROUP BY ALL
