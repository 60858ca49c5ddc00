WITH readings AS {{decoded_feed}} SELECT * FROM {{hourly_winners(readings)}}
