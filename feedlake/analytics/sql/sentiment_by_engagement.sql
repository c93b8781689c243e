-- uses: score_sentiment
WITH ranked AS (
    SELECT engagement_score, summary_sentiment_label AS label,
           rank() OVER (ORDER BY engagement_score NULLS LAST) - 1 AS smaller, count(engagement_score) OVER () AS n
    FROM score_sentiment
)
SELECT if(engagement_score IS NULL, 0, 1 + 10 * smaller // n)::INT AS decile,
       min(engagement_score) AS min_engagement, max(engagement_score) AS max_engagement,
       count(*) FILTER (label = 'positive') AS positive_count,
       count(*) FILTER (label = 'neutral') AS neutral_count,
       count(*) FILTER (label = 'negative') AS negative_count,
       count(*) AS total_count,
       round(100000 * positive_count // total_count * 0.001, 2)::DECIMAL(23, 2) AS positive_pct,
       round(100000 * neutral_count // total_count * 0.001, 2)::DECIMAL(23, 2) AS neutral_pct,
       round(100000 * negative_count // total_count * 0.001, 2)::DECIMAL(23, 2) AS negative_pct
FROM ranked
GROUP BY decile
