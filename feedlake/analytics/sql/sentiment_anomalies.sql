-- uses: _scored
WITH scoped AS (
    SELECT unnest(['all', source_id]) AS scope, date, tone FROM _scored
), days AS (
    SELECT scope, date, count(*) AS article_count, avg(tone) AS net_sentiment
    FROM scoped GROUP BY ALL HAVING count(*) >= 5
)
SELECT d.*, count(*) AS baseline_count, avg(tone) AS baseline_net,
       (net_sentiment - baseline_net) * sqrt(article_count) / stddev_pop(tone) AS z,
       CASE WHEN round(z, 11) >= 3 THEN 'spike' WHEN round(z, 11) <= -3 THEN 'drop' ELSE 'none' END AS flag
FROM days d JOIN scoped a ON a.scope = d.scope AND d.date - a.date BETWEEN 1 AND 14
GROUP BY d.scope, d.date, article_count, net_sentiment
HAVING baseline_count >= 20 AND min(tone) < max(tone)
