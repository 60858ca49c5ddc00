-- A JSON object as a map, in which the last of a repeated key counts.
CASE WHEN json_type($input) = 'OBJECT' THEN map_from_entries(list_filter(
    list_zip(json_keys($input), json_extract($input, '$.*')),
    lambda member, place: NOT list_contains(json_keys($input)[place + 1:], member[1])
)) END
