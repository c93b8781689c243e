-- uses: _deliveries
WITH parts AS (
    SELECT link, regexp_extract(trim(link, ' '), '^([^?#]*)\??([^#]*)', ['path', 'query']) AS part
    FROM _deliveries
    WHERE link IS NOT NULL
), cleaned AS (
    SELECT *, [p FOR p IN string_split(part.query, '&') IF NOT regexp_matches(p, '^(utm_\w+|fbclid|gclid)=')] AS kept
    FROM parts
)
SELECT rtrim(concat(part.path, '?', array_to_string(kept, '&')), '?&') AS page,
       count(DISTINCT link) AS link_count, count(*) AS delivery_count, max(link) AS example_link
FROM cleaned
GROUP BY page
HAVING link_count > 1
