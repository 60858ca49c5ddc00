SELECT * EXCLUDE (outcome) FROM {{live_upsert_merge}}
