-- uses: _scored, _predictions
WITH scoped AS (
    SELECT unnest(['all', source_id]) AS scope, label AS a, lower(predicted_sentiment) AS b
    FROM _scored JOIN _predictions ON item = event_id
), chance AS (
    SELECT scope, sum(x.n * y.n) AS products
    FROM (SELECT scope, a AS label, count(*) AS n FROM scoped GROUP BY ALL) x
    JOIN (SELECT scope, b AS label, count(*) AS n FROM scoped GROUP BY ALL) y USING (scope, label)
    GROUP BY scope
), counts AS (
    SELECT scope, count(*) AS article_count, count(*) FILTER (a = b) AS agree_count,
           count(*) FILTER (least(a, b) = 'negative' AND greatest(a, b) = 'positive') AS opposite_count,
           coalesce(any_value(products), 0) / (article_count * article_count) AS expected
    FROM scoped LEFT JOIN chance USING (scope)
    WHERE scope IS NOT NULL
    GROUP BY scope
)
SELECT * EXCLUDE (expected), (agree_count / article_count - expected) / nullif(1 - expected, 0) AS kappa FROM counts
