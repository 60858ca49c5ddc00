SELECT "partition", "offset", * EXCLUDE ("partition", "offset", "timestamp", value, payload, well_formed)
FROM {{decoded_feed}}
