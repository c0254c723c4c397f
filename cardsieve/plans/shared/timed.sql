-- The rows of `fields` with the instant that their `time_text` names, or null.
SELECT
    * EXCLUDE (part),
    if(part.day LIKE '0000%', NULL, try_cast(part.day AS DATE))
    + (coalesce(nullif(part.clock, ''), '00:00') || left(part.seconds, 10))::TIME
    - to_minutes(
        coalesce(try_cast(part.sign || part.hours AS INT) * 60, 0)
        + coalesce(try_cast(part.sign || part.minutes AS INT), 0)
    ) AS event_timestamp
FROM (
    SELECT *, regexp_extract(
        regexp_replace(time_text, '[+-]18:(0[1-9]|[1-5]\d)$', '!'),
        '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d)(:[0-5]\d(?:\.\d{1,9})?)?'
        || '(?:Z|([+-])(0\d|1[0-8]):([0-5]\d))?)?$',
        ['day', 'clock', 'seconds', 'sign', 'hours', 'minutes']
    ) AS part
    FROM fields
)
