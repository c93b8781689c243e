-- uses: build_enriched, _scored
SELECT e.*, title_sentiment_score, summary_sentiment_score, title_sentiment_label, summary_sentiment_label
FROM build_enriched e JOIN _scored USING (event_id)
