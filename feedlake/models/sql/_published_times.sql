-- Every date text in staging and in the queue, with the clock time and the instant that it states.
WITH texts AS (
    SELECT try_cast(rss_entry AS JSON) ->> '$.published' AS published FROM feed_staging
    UNION
    SELECT try_cast(body AS JSON) ->> '$.rss_entry.published' FROM queue_messages
), parts AS (
    SELECT published,
           regexp_extract(
               trim(published, ' '),
               '^(?:(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), )?(\d\d? [A-Z][a-z]{2} \d{4} \d\d:\d\d:\d\d) '
               || '([+-]\d{4}|GMT|UTC|[ECMP][SD]T)$',
               ['clock', 'zone']) AS rfc,
           regexp_extract(
               trim(published, ' '),
               '^(\d{4}-\d\d-\d\d)(?:(T(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?)(Z|[+-]\d\d:\d\d)?)?$',
               ['date', 'time', 'zone']) AS iso
    FROM texts
), clocks AS (
    SELECT published,
           coalesce(try_strptime(rfc.clock, '%d %b %Y %H:%M:%S'), try_cast(iso.date || iso.time AS TIMESTAMP)) AS clock,
           replace(rfc.zone || iso.zone, ':', '') AS zone
    FROM parts
), offsets AS (
    SELECT *,
           CASE WHEN zone[1] IN ('+', '-') THEN (zone[1] || '1')::INT * (zone[2:3]::INT * 60 + zone[4:5]::INT)
                WHEN zone IN ('', 'Z', 'GMT', 'UTC') THEN 0
                ELSE 60 * ((zone[2] = 'D')::INT - 4 - strpos('ECMP', zone[1]))
           END AS offset_minutes
    FROM clocks
)
SELECT published, clock AS stated_local, timezone('UTC', clock - to_minutes(offset_minutes)) AS stated_at
FROM offsets
