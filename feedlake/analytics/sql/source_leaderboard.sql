-- uses: _scored, build_enriched
SELECT source, count(*) AS article_count,
       round(100000 * count(*) // (sum(count(*)) OVER ())::BIGINT * 0.001, 2)::DECIMAL(23, 2) AS share_pct,
       count(DISTINCT date) AS active_days, sum(tone) / count(*) AS net_sentiment,
       avg(engagement_score) AS mean_engagement,
       if(article_count >= 20, rank() OVER (PARTITION BY article_count >= 20 ORDER BY net_sentiment DESC), NULL)::INT
           AS sentiment_rank
FROM _scored JOIN build_enriched USING (event_id)
WHERE source IS NOT NULL
GROUP BY source
