SELECT
    (SELECT count(*) FROM archive_readings) AS n_readings,
    count(*) AS n_rows,
    count(DISTINCT heure) AS n_hours,
    count(*) FILTER (number IS NULL) AS n_set_aside,
    count(number) FILTER (place = 1) AS n_written,
    count(number) FILTER (place > 1) AS n_overwritten
FROM {{ranked_groups(archive_readings)}}
