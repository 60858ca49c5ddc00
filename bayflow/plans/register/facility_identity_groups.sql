WITH RECURSIVE sightings AS (
    SELECT grp_identifiant, nullif(idobj, '') AS object, {{facility_number}} AS number, min(date) AS since,
        max(date) AS until
    FROM {{archive}}
    WHERE grp_identifiant <> ''
    GROUP BY ALL
),
links AS (
    SELECT a.grp_identifiant AS a, b.grp_identifiant AS b FROM sightings a JOIN sightings b USING (object)
    UNION
    SELECT a.grp_identifiant, b.grp_identifiant FROM sightings a JOIN sightings b USING (number)
),
reachable AS (
    SELECT grp_identifiant AS id, grp_identifiant AS other FROM sightings
    UNION
    SELECT id, b FROM reachable JOIN links ON a = other
)
SELECT
    id AS grp_identifiant, min(other) AS group_id, count(DISTINCT other) AS n_ids,
    min(since) AS first_date, max(until) AS last_date
FROM reachable JOIN sightings ON grp_identifiant = other
GROUP BY id
