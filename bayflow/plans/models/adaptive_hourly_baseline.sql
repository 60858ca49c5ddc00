WITH RECURSIVE hours AS MATERIALIZED (
    SELECT
        grp_identifiant, hour_start, avg(greatest(disponibilite, 0)) AS observed,
        row_number() OVER (PARTITION BY grp_identifiant, hour(hour_start) ORDER BY hour_start) - 1 AS n_earlier
    FROM {{stated_availability}}
    GROUP BY grp_identifiant, hour_start
),
levels AS (
    SELECT grp_identifiant, hour_start, observed, NULL::DOUBLE AS expected, observed AS level, n_earlier
    FROM hours
    WHERE n_earlier = 0
    UNION ALL
    SELECT h.grp_identifiant, h.hour_start, h.observed, l.level, 0.3 * h.observed + 0.7 * l.level, h.n_earlier
    FROM levels l
    JOIN hours h ON h.grp_identifiant = l.grp_identifiant AND hour(h.hour_start) = hour(l.hour_start)
        AND h.n_earlier = l.n_earlier + 1
)
SELECT * FROM levels
