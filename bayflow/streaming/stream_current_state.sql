SELECT
    grp_identifiant,
    min("timestamp") OVER facility AS first_seen,
    "timestamp" AS last_seen,
    count(*) OVER facility AS n_messages,
    grp_nom, grp_statut, grp_disponible,
    CASE WHEN grp_statut > 0 THEN {{percent_free}} END AS dispo_pourcentage
FROM {{decoded_feed}}
WHERE grp_identifiant IS NOT NULL
WINDOW facility AS (PARTITION BY grp_identifiant)
QUALIFY row_number() OVER (facility ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
