WITH sightings AS (SELECT DISTINCT grp_identifiant, date FROM {{archive}}),
arrivals AS (SELECT date AS last_seen, lead(date) OVER (ORDER BY date) AS next_arrival FROM sightings GROUP BY date),
silences AS (
    SELECT
        grp_identifiant,
        date AS last_seen,
        lead(date) OVER (PARTITION BY grp_identifiant ORDER BY date) AS resumed_at,
        coalesce(resumed_at, max(date) OVER ()) AS ended_at
    FROM sightings
)
SELECT
    grp_identifiant, last_seen, resumed_at,
    date_sub('minute', last_seen, ended_at) AS minutes,
    next_arrival >= ended_at AS feed_down
FROM silences JOIN arrivals USING (last_seen)
WHERE grp_identifiant IS NOT NULL AND ended_at > last_seen + INTERVAL 15 MINUTES
