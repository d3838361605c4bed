-- What each raw text gives when it is read as a number and as a time in UTC.
SELECT raw, clean,
       CASE WHEN regexp_full_match(clean, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(TRY_CAST(clean AS DOUBLE))
            THEN TRY_CAST(clean AS DOUBLE) END AS number,
       TRY_CAST(parts.day || parts.clock AS TIMESTAMP) - to_minutes(
           coalesce(60 * TRY_CAST(parts.sign || parts.hours AS INTEGER)
                    + TRY_CAST(parts.sign || parts.minutes AS INTEGER), 0)) AS instant
FROM (
    SELECT *, regexp_extract(
        clean, '^(\d{4}-\d\d-\d\d)(?:([T ]\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|([+-])(\d\d):(\d\d))?)?$',
        ['day', 'clock', 'sign', 'hours', 'minutes']) AS parts
    FROM trimmed_texts
)
