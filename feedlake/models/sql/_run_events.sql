-- The events that each run brings.
-- uses: _run_articles
SELECT event_id, source_id, date_key, link, title, summary, published_at, published_local, load_timestamp,
       coalesce(len(regexp_extract_all(title, '[ \t\n\v\f\r]+')) + 1, 0)::INT AS title_word_count,
       coalesce(len(regexp_extract_all(summary, '[ \t\n\v\f\r]+')) + 1, 0)::INT AS summary_word_count,
       run
FROM _run_articles
