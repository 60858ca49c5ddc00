WITH readings AS {{decoded_elements}}, winners AS {{hourly_winners(readings)}}
SELECT * FROM {{labelled_points(winners)}}
