-- uses: _predictions
SELECT event_id, title, summary, source_id, published_at,
       CASE predicted_sentiment WHEN 'POSITIVE' THEN 1 WHEN 'NEGATIVE' THEN -1 ELSE 0 END AS predicted_label,
       predicted_sentiment, confidence
FROM _articles JOIN _predictions ON item = event_id
