WITH hours AS (
    SELECT
        grp_identifiant, hour_start, median(disponibilite::DOUBLE) AS observed,
        (grp_identifiant, hour(hour_start), isodow(hour_start) > 5) AS peers
    FROM {{stated_availability}}
    GROUP BY grp_identifiant, hour_start
),
norms AS (
    SELECT *, count(*) OVER (PARTITION BY peers) AS n_peers, median(observed) OVER (PARTITION BY peers) AS usual
    FROM hours
)
SELECT
    * EXCLUDE (peers),
    median(abs(observed - usual)) OVER (PARTITION BY peers) AS spread,
    CASE WHEN n_peers >= 3 THEN (observed - usual) / greatest(spread, 1) END AS score,
    abs(score) > 5 AS unusual
FROM norms
