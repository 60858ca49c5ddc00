-- An int field of the map named fields: only integer literals within 32 bits count.
CASE WHEN json_type(fields['$input']) IN ('BIGINT', 'UBIGINT') THEN try_cast(fields['$input'] ->> '$' AS INTEGER) END
