-- The text as JSON if it is one standard JSON object. DuckDB alone would accept NaN, infinities and trailing commas.
CASE
    WHEN json_valid($input) AND regexp_matches($input, '^\s*\{')
        AND NOT regexp_matches(regexp_replace($input, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
    THEN try_cast($input AS JSON)
END
