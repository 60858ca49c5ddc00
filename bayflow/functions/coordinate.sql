-- A coordinate of the map named place: only numbers count.
CASE WHEN json_type(place['$input']) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (place['$input'] ->> '$')::DOUBLE END
