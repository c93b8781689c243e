-- uses: _run_scored
SELECT event_id, source_id, date_key, title_sentiment_score, summary_sentiment_score,
       title_sentiment_label, summary_sentiment_label, run AS scored_in_run
FROM _run_scored
QUALIFY run = min(run) OVER (PARTITION BY event_id)
