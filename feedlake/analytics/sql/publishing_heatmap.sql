-- uses: _scored
SELECT day_of_week, published_hour, day_of_week IN (1, 7) AS is_weekend,
       count(event_id) AS article_count, count(DISTINCT source_id) AS source_count, avg(tone) AS net_sentiment
FROM (SELECT (n // 24 + 1)::INT AS day_of_week, (n % 24)::INT AS published_hour FROM range(168) hours (n))
LEFT JOIN _scored ON dayofweek(date) + 1 = day_of_week AND hour(published_local) = published_hour
GROUP BY day_of_week, published_hour
