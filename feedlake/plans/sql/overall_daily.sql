-- uses: _scored
SELECT date, source_id,
       count(*) FILTER (overall = 'positive') AS positive_count,
       count(*) FILTER (overall = 'neutral') AS neutral_count,
       count(*) FILTER (overall = 'negative') AS negative_count,
       count(*) AS total_count,
       round(100000 * positive_count // total_count * 0.001, 2)::DECIMAL(23, 2) AS positive_pct,
       round(100000 * neutral_count // total_count * 0.001, 2)::DECIMAL(23, 2) AS neutral_pct,
       round(100000 * negative_count // total_count * 0.001, 2)::DECIMAL(23, 2) AS negative_pct,
       date || '_' || source_id AS date_source
FROM (SELECT *, coalesce(title_sentiment_label, summary_sentiment_label) AS overall FROM _scored)
GROUP BY date, source_id
