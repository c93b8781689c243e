-- uses: _predictions, _verdicts
SELECT least(floor(10 * confidence), 9)::INT AS bin, count(*) AS article_count,
       count(*) FILTER (lower(predicted_sentiment) = verdict) AS correct_count,
       correct_count / article_count AS accuracy, avg(confidence) AS mean_confidence, mean_confidence - accuracy AS gap
FROM _articles JOIN _predictions ON item = event_id JOIN _verdicts USING (link)
WHERE is_judged
GROUP BY bin
