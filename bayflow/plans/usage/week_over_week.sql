WITH hours AS (SELECT grp_identifiant, hour_start, avg(disponibilite) AS mean FROM {{stated_availability}} GROUP BY ALL)
SELECT
    this.grp_identifiant,
    this.hour_start,
    this.mean AS mean_now,
    earlier.mean AS mean_week_ago,
    this.mean - earlier.mean AS change,
    CASE WHEN earlier.mean > 0 THEN this.mean / earlier.mean END AS ratio
FROM hours this
LEFT JOIN hours earlier
    ON earlier.grp_identifiant = this.grp_identifiant AND earlier.hour_start = this.hour_start - INTERVAL 168 HOURS
