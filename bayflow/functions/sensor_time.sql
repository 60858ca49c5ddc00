-- The sensor time in UTC, if grp_horodatage has the exact format and is a real time.
CASE
    WHEN regexp_full_match(grp_horodatage, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:[0-5]\d)')
        AND grp_horodatage[1:4] > '0000' AND grp_horodatage[21:] <= '18:00'
    THEN try_strptime(grp_horodatage[1:19], '%Y-%m-%dT%H:%M:%S') - to_minutes(
        CASE grp_horodatage[20] WHEN 'Z' THEN 0 ELSE
            (grp_horodatage[20] || '1')::INTEGER
                * (60 * grp_horodatage[21:22]::INTEGER + grp_horodatage[24:25]::INTEGER)
        END)
END
