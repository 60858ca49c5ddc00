WITH points AS (
    SELECT grp_identifiant, date, struct_pack(grp_nom, grp_exploitation, latitude, longitude) AS attributes
    FROM {{archive}}
    WHERE grp_identifiant IS NOT NULL AND grp_nom IS NOT NULL AND grp_exploitation IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY grp_identifiant, date
        ORDER BY grp_nom DESC, grp_exploitation DESC, latitude DESC NULLS LAST, longitude DESC NULLS LAST
    ) = 1
),
marked AS (
    SELECT *, attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY grp_identifiant ORDER BY date) AS is_change
    FROM points
)
SELECT
    grp_identifiant, version, attributes.grp_nom, attributes.grp_exploitation, attributes.latitude,
    attributes.longitude,
    min(date) AS valid_from,
    lead(min(date)) OVER (PARTITION BY grp_identifiant ORDER BY version) AS valid_to,
    count(*) AS n_dates
FROM (SELECT *, (count_if(is_change) OVER (PARTITION BY grp_identifiant ORDER BY date))::INTEGER AS version FROM marked)
GROUP BY grp_identifiant, version, attributes
