-- uses: _scored, _verdicts
WITH labelled AS (
    SELECT (step * 0.05)::DECIMAL(3, 2) AS threshold, verdict,
           CASE WHEN score > step / 20 THEN 'positive' WHEN score < -step / 20 THEN 'negative'
                WHEN score IS NOT NULL THEN 'neutral' END AS label
    FROM range(11) steps (step)
    LEFT JOIN (SELECT title_sentiment_score AS score, verdict FROM _scored JOIN _verdicts USING (link) WHERE is_judged)
         ON true
)
SELECT threshold,
       count(*) FILTER (label = 'positive') AS positive_count,
       count(*) FILTER (label = 'neutral') AS neutral_count,
       count(*) FILTER (label = 'negative') AS negative_count,
       count(label) AS total_count,
       count(*) FILTER (label = verdict) AS correct_count,
       row_number() OVER (ORDER BY correct_count DESC, threshold) = 1 AS is_best
FROM labelled
GROUP BY threshold
