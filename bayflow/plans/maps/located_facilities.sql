-- Each facility's latest live row with a valid position.
SELECT * FROM {{live}} WHERE {{valid_position}} QUALIFY date = max(date) OVER (PARTITION BY grp_identifiant)
