-- uses: _text_scores, _predictions
SELECT message_no, received_at, link, source, title,
       t.score AS title_sentiment_score, s.score AS summary_sentiment_score,
       t.label AS title_sentiment_label, s.label AS summary_sentiment_label, predicted_sentiment, confidence
FROM _message_entries
JOIN _text_scores t ON t.text = coalesce(title, '')
JOIN _text_scores s ON s.text = coalesce(summary, '')
JOIN _predictions ON item = message_no::VARCHAR
