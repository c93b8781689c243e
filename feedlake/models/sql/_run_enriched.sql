-- The enriched form of each run's events.
-- uses: _run_articles
WITH counted AS (
    SELECT *,
           len(string_split(title, ' '))::INT AS title_word_count,
           len(string_split(summary, ' '))::INT AS summary_word_count
    FROM _run_articles
)
SELECT event_id, title, summary, source_id, date_key, published_at, published_local, load_timestamp,
       title_word_count, summary_word_count,
       ((title_word_count + summary_word_count) * 0.01)::DECIMAL(16, 6) AS engagement_score,
       hour(published_local)::INT AS published_hour,
       run
FROM counted
