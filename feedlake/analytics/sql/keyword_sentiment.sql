-- uses: _scored, _mentions
SELECT keyword,
       count(*) FILTER (label = 'positive') AS positive_count,
       count(*) FILTER (label = 'neutral') AS neutral_count,
       count(*) FILTER (label = 'negative') AS negative_count,
       count(*) AS total_count,
       count(DISTINCT source_id) AS source_count, avg(tone) AS net_sentiment
FROM _scored JOIN _mentions USING (event_id)
GROUP BY keyword
HAVING total_count >= 5
