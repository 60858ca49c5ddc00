-- Percent free, uncapped.
100 * (greatest(coalesce(grp_disponible, 0), 0) / nullif(grp_exploitation, 0))
