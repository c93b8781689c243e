-- Each run's articles with their scores, labels and tone.
-- uses: _text_scores
SELECT a.*,
       t.score AS title_sentiment_score, s.score AS summary_sentiment_score,
       t.label AS title_sentiment_label, s.label AS summary_sentiment_label,
       t.label, (t.label = 'positive')::INT - (t.label = 'negative')::INT AS tone,
       t.matches AS title_matches, t.matches + s.matches AS matches, t.tokens + s.tokens AS tokens
FROM _run_articles a
JOIN _text_scores t ON t.text = coalesce(a.title, '')
JOIN _text_scores s ON s.text = coalesce(a.summary, '')
