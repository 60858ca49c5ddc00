SELECT grp_identifiant, moment AS mark, free, age AS age_minutes FROM {{held_minutes}} WHERE minute(moment) % 5 = 0
