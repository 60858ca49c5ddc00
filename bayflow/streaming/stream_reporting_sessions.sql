WITH marked AS (
    SELECT
        grp_identifiant,
        "timestamp",
        max("timestamp") OVER () AS clock,
        "timestamp" > lag("timestamp")
            OVER (PARTITION BY grp_identifiant ORDER BY "timestamp") + INTERVAL 15 MINUTES AS resumes
    FROM {{decoded_feed}}
)
SELECT
    grp_identifiant,
    min("timestamp") AS started_at,
    max("timestamp") AS last_seen,
    count(*) AS n_messages,
    CASE
        WHEN session < max(session) OVER (PARTITION BY grp_identifiant) THEN 'resumed'
        WHEN clock > max("timestamp") + INTERVAL 15 MINUTES THEN 'silent'
        ELSE 'open'
    END AS state
FROM (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY grp_identifiant ORDER BY "timestamp") AS session FROM marked
)
WHERE grp_identifiant IS NOT NULL
GROUP BY grp_identifiant, session, clock
