-- Each keyword of each article, with how often it occurs and whether the title has it.
-- uses: _articles
WITH occurrences AS (
    SELECT event_id, true AS in_title, unnest(regexp_extract_all(title, '[A-Za-z]{3,}')) AS token FROM _articles
    UNION ALL
    SELECT event_id, false, unnest(regexp_extract_all(summary, '[A-Za-z]{3,}')) FROM _articles
)
SELECT event_id, lower(token) AS keyword, count(*) AS occurrences, bool_or(in_title) AS in_title
FROM occurrences
WHERE keyword NOT IN (SELECT word FROM stop_words)
GROUP BY ALL
