WITH neighbourhoods AS (
    SELECT
        grp_identifiant, date, free,
        count(*) OVER around AS n_points,
        median(free::DOUBLE) OVER around AS local_median,
        list(free) OVER around AS neighbours
    FROM {{free_points}}
    WINDOW around AS (
        PARTITION BY grp_identifiant ORDER BY date
        RANGE BETWEEN INTERVAL 15 MINUTES PRECEDING AND INTERVAL 15 MINUTES FOLLOWING
    )
)
SELECT * EXCLUDE (neighbours), list_median(list_transform(neighbours, lambda v: abs(v - local_median))) AS local_mad
FROM neighbourhoods
WHERE n_points >= 5 AND abs(free - local_median) > greatest(20, 5 * local_mad)
