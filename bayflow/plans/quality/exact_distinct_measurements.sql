-- The exact counts that the daily sketches estimate.
WITH sightings AS (
    SELECT date::DATE AS seen_on, grp_identifiant, grp_horodatage, unnest(range(7))::INTEGER AS days_ago
    FROM {{archive}}
    WHERE grp_identifiant IS NOT NULL AND grp_horodatage IS NOT NULL
)
SELECT
    seen_on + days_ago AS day,
    count(*) FILTER (days_ago = 0) AS n_rows,
    count(DISTINCT grp_identifiant) FILTER (days_ago = 0) AS facilities_1d,
    count(DISTINCT (grp_identifiant, grp_horodatage)) FILTER (days_ago = 0) AS measurements_1d,
    count(DISTINCT grp_identifiant) AS facilities_7d,
    count(DISTINCT (grp_identifiant, grp_horodatage)) AS measurements_7d
FROM sightings
GROUP BY 1
HAVING n_rows > 0
