-- The hourly averages of some readings, each with its id as a number and its place among those claiming that key.
SELECT *, row_number() OVER (
    PARTITION BY heure, jour, number
    ORDER BY last_date DESC, grp_nom DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST,
        grp_identifiant DESC
) AS place
FROM (
    SELECT
        heure, jour, grp_identifiant, grp_nom, latitude, longitude,
        avg(disponibilite) AS moyenne_disponibilite,
        count(*) AS n_rows,
        count(disponibilite) AS n_values,
        max(date) AS last_date,
        {{facility_number}} AS number
    FROM $input
    GROUP BY heure, jour, grp_identifiant, grp_nom, latitude, longitude
)
