-- The rows of `typed` with `moment`: their `event_time` text in UTC, if it is a valid time.
timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(event_time,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
        THEN TRY_CAST(event_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS moment
    FROM typed
)
