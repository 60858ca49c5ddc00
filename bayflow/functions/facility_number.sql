-- An id of 1 to 18 digits as a number.
CASE WHEN regexp_full_match(grp_identifiant, '[0-9]{1,18}') THEN grp_identifiant::BIGINT END
