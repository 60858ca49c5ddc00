WITH polls AS (
    SELECT
        snapshot_id, source_id, fetched_at,
        lag(snapshot_id) OVER (PARTITION BY source_id ORDER BY fetched_at, snapshot_id) AS previous_id
    FROM {{responses}}
    WHERE len(elements) > 0
),
states AS (
    SELECT snapshot_id, grp_identifiant, grp_statut, grp_disponible
    FROM {{decoded_elements}}
    WHERE grp_identifiant IS NOT NULL
    QUALIFY position = max(position) OVER (PARTITION BY snapshot_id, grp_identifiant)
),
earlier AS (
    SELECT s.* REPLACE (p.snapshot_id AS snapshot_id) FROM polls p JOIN states s ON s.snapshot_id = p.previous_id
)
SELECT
    snapshot_id, grp_identifiant, source_id, fetched_at,
    CASE WHEN e.snapshot_id IS NULL THEN 'appeared' WHEN s.snapshot_id IS NULL THEN 'vanished'
        ELSE 'changed' END AS change,
    e.grp_statut AS old_status, s.grp_statut AS new_status,
    e.grp_disponible AS old_free, s.grp_disponible AS new_free
FROM states s FULL JOIN earlier e USING (snapshot_id, grp_identifiant) JOIN polls USING (snapshot_id)
WHERE change <> 'changed' OR old_status IS DISTINCT FROM new_status OR old_free IS DISTINCT FROM new_free
