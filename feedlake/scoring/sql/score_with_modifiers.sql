-- uses: _scored
WITH texts AS (
    SELECT event_id, 'title' AS part, regexp_extract_all(title, '[A-Za-z]+') AS words FROM _scored
    UNION ALL
    SELECT event_id, 'summary', regexp_extract_all(summary, '[A-Za-z]+') FROM _scored
), sums AS (
    SELECT event_id, part, count(this.polarity) AS matches,
           coalesce(sum(greatest(-1, least(1, this.polarity * coalesce(prior.modifier, 1))))
                    FILTER (this.polarity IS NOT NULL), 0) AS total,
           total::DOUBLE / greatest(matches, 1) AS score,
           CASE WHEN total * 10 > matches THEN 'positive' WHEN total * 10 < -matches THEN 'negative'
                ELSE 'neutral' END AS label
    FROM (SELECT event_id, part, unnest(words) AS token, unnest(list_prepend(NULL, words)) AS previous FROM texts)
    LEFT JOIN polarity_lexicon this ON this.word = lower(token)
    LEFT JOIN polarity_lexicon prior ON prior.word = lower(previous)
    GROUP BY event_id, part
)
SELECT plain.event_id, t.score AS title_sentiment_score, s.score AS summary_sentiment_score,
       t.label AS title_sentiment_label, s.label AS summary_sentiment_label,
       t.label <> plain.label AS title_label_changed
FROM _scored plain
JOIN sums t ON t.event_id = plain.event_id AND t.part = 'title'
JOIN sums s ON s.event_id = plain.event_id AND s.part = 'summary'
