-- The exact quantiles one percent of rank below and above the three that are estimated.
SELECT
    if(grp_identifiant IS NULL, 'network', 'facility') AS scope,
    coalesce(grp_identifiant, '') AS id,
    count(*) AS n_rows,
    quantile_disc({{percent_free}}, [0.04, 0.49, 0.94]) AS lowest,
    quantile_disc({{percent_free}}, [0.06, 0.51, 0.96]) AS highest
FROM {{sized_readings(archive_readings)}}
GROUP BY ROLLUP (grp_identifiant)
