-- The supplied classifier's result for each article and each message.
-- uses: _model_words
WITH totals AS (
    SELECT item, class_name, coalesce(sum(weight), 0) AS total
    FROM (SELECT item, unnest(list_append(words[:512], '[bias]')) AS token FROM _model_words)
    JOIN (SELECT DISTINCT class_name FROM classifier_weights) ON true
    LEFT JOIN classifier_weights USING (token, class_name)
    GROUP BY ALL
)
SELECT item, upper(first(class_name ORDER BY total DESC, class_name)) AS predicted_sentiment,
       1 / sum(exp(total - best)) AS confidence
FROM (SELECT *, max(total) OVER (PARTITION BY item) AS best FROM totals)
GROUP BY item
