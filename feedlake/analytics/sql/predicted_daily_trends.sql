-- uses: _predictions
SELECT date, predicted_sentiment, count(*) AS article_count,
       round(100000 * count(*) // (sum(count(*)) OVER (PARTITION BY date))::BIGINT * 0.001, 2)::DECIMAL(23, 2) AS pct,
       avg(confidence) AS mean_confidence, count(*) FILTER (confidence >= 0.9) AS confident_count
FROM _articles JOIN _predictions ON item = event_id
GROUP BY date, predicted_sentiment
