SELECT * EXCLUDE (payload, well_formed, date, heure, jour) FROM {{decoded_elements}}
