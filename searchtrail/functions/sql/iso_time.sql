CASE WHEN regexp_full_match($1, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
THEN try_cast(regexp_replace($1, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
    - to_hours(coalesce(try_cast(regexp_extract($1, '([+-]\d\d):\d\d$', 1) AS INT), 0))
    - to_minutes(coalesce(try_cast(regexp_replace($1, '^.*([+-])\d\d:(\d\d)$', '\1\2') AS INT), 0))
END
