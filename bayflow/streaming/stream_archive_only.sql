SELECT * EXCLUDE ("partition", "offset") FROM {{feed_decode}}
