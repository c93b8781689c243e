-- uses: _scored
SELECT date, label,
       (row_number() OVER (
           PARTITION BY date, label
           ORDER BY tone * title_sentiment_score DESC, tone * summary_sentiment_score DESC, event_id))::INT AS position,
       event_id, source_id, title, title_sentiment_score
FROM _scored
WHERE tone <> 0
QUALIFY position <= 5
