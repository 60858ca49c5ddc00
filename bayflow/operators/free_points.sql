-- Each active facility's lowest free count per minute, with the times of its previous and next point.
SELECT *, lag(date) OVER series AS previous_date, lead(date) OVER series AS next_date
FROM (
    SELECT grp_identifiant, date_trunc('minute', date) AS date, min(grp_disponible) AS free
    FROM {{archive}}
    WHERE grp_identifiant IS NOT NULL AND grp_disponible IS NOT NULL AND grp_statut > 0
    GROUP BY 1, 2
)
WINDOW series AS (PARTITION BY grp_identifiant ORDER BY date)
