WITH raised AS (
    SELECT "partition", "offset", grp_identifiant, "timestamp", grp_disponible,
        if(grp_disponible <= 0, 'full', 'cleared') AS alert
    FROM {{decoded_feed}}
    WHERE grp_identifiant IS NOT NULL AND grp_statut > 0 AND grp_disponible NOT BETWEEN 1 AND 9
    QUALIFY alert <> lag(alert, 1, 'cleared')
        OVER (PARTITION BY grp_identifiant ORDER BY "timestamp", "partition", "offset")
)
SELECT *, row_number() OVER (PARTITION BY grp_identifiant ORDER BY "timestamp", "partition", "offset") AS alert_number
FROM raised
