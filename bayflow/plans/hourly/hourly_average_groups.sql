WITH readings AS {{archive}} SELECT * EXCLUDE (number, place) FROM {{ranked_groups(readings)}}
