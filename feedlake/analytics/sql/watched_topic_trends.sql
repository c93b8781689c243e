-- uses: _scored
WITH phrases AS (
    SELECT topic, lower(regexp_replace(' ' || term || ' ', '[^A-Za-z]+', ' ', 'g')) AS phrase FROM watch_terms
), texts AS (
    SELECT event_id, label, date_trunc('week', date)::DATE AS week_start, count(*) OVER (PARTITION BY week_start) AS n,
           lower(regexp_replace(' ' || title || ' ', '[^A-Za-z]+', ' ', 'g')) AS title_words,
           lower(regexp_replace(' ' || summary || ' ', '[^A-Za-z]+', ' ', 'g')) AS summary_words
    FROM _scored
), matches AS (
    SELECT DISTINCT event_id, label, week_start, n, topic
    FROM texts JOIN phrases ON contains(title_words, phrase) OR contains(summary_words, phrase)
    WHERE topic IS NOT NULL AND phrase <> ' '
)
SELECT topic, week_start,
       count(*) FILTER (label = 'positive') AS positive_count,
       count(*) FILTER (label = 'neutral') AS neutral_count,
       count(*) FILTER (label = 'negative') AS negative_count,
       count(*) AS total_count,
       round(100000 * total_count // n * 0.001, 2)::DECIMAL(23, 2) AS share_pct
FROM matches
GROUP BY topic, week_start, n
