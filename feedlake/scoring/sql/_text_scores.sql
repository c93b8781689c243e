-- The lexicon's score and label for every title and summary. A null text stands here as the empty one.
-- uses: _run_articles, _message_entries
WITH texts AS (
    SELECT coalesce(title, '') AS text FROM _deliveries
    UNION SELECT coalesce(summary, '') FROM _run_articles
    UNION SELECT unnest([coalesce(title, ''), coalesce(summary, '')]) FROM _message_entries
), sums AS (
    SELECT text, count(token) AS tokens, count(polarity) AS matches, coalesce(sum(polarity), 0) AS total
    FROM (SELECT text, unnest(list_append(regexp_extract_all(text, '[A-Za-z]+'), NULL)) AS token FROM texts)
    LEFT JOIN polarity_lexicon ON word = lower(token)
    GROUP BY text
)
SELECT text, tokens, matches, (total * 100)::BIGINT / (100 * greatest(matches, 1)) AS score,
       CASE WHEN total * 10 > matches THEN 'positive' WHEN total * 10 < -matches THEN 'negative'
            ELSE 'neutral' END AS label
FROM sums
