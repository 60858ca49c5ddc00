WITH points AS (
    SELECT grp_identifiant, date_trunc('minute', date) AS date, min(grp_statut) AS grp_statut
    FROM {{archive}}
    WHERE grp_identifiant IS NOT NULL AND grp_statut IS NOT NULL
    GROUP BY 1, 2
),
marked AS (
    SELECT
        *,
        grp_statut IS DISTINCT FROM lag(grp_statut) OVER series AS is_change,
        least(15, coalesce(date_sub('minute', date, lead(date) OVER series), 0)) AS observed
    FROM points
    WINDOW series AS (PARTITION BY grp_identifiant ORDER BY date)
)
SELECT
    grp_identifiant,
    min(date) AS started_at,
    max(date) AS last_seen,
    lead(min(date)) OVER episodes AS ended_at,
    grp_statut,
    grp_statut > 0 AS active,
    lag(grp_statut) OVER episodes AS previous_status,
    count(*) AS n_points,
    sum(observed)::BIGINT AS observed_minutes
FROM (SELECT *, count_if(is_change) OVER (PARTITION BY grp_identifiant ORDER BY date) AS episode FROM marked)
GROUP BY grp_identifiant, episode, grp_statut
WINDOW episodes AS (PARTITION BY grp_identifiant ORDER BY episode)
