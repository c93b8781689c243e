-- The labels happen to sort alphabetically from negative to positive.
-- uses: _scored
SELECT source, count(*) AS article_count, count(*) FILTER (label = summary_sentiment_label) AS agree_count,
       count(*) FILTER (label > summary_sentiment_label) AS rosier_count,
       count(*) FILTER (label < summary_sentiment_label) AS darker_count,
       count(*) FILTER (list_sort([label, summary_sentiment_label]) = ['negative', 'positive']) AS opposite_count,
       avg(title_sentiment_score - summary_sentiment_score) AS mean_gap
FROM _scored
WHERE title IS NOT NULL AND summary IS NOT NULL
GROUP BY source
