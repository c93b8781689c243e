-- uses: _articles, _verdicts
SELECT date, source_id,
       count(*) FILTER (verdict = 'positive') AS positive_count,
       count(*) FILTER (verdict = 'neutral') AS neutral_count,
       count(*) FILTER (verdict = 'negative') AS negative_count,
       count(*) AS total_count,
       count(*) FILTER (is_fallback) AS fallback_count,
       round(100000 * positive_count // total_count * 0.001, 2)::DECIMAL(23, 2) AS positive_pct,
       round(100000 * neutral_count // total_count * 0.001, 2)::DECIMAL(23, 2) AS neutral_pct,
       round(100000 * negative_count // total_count * 0.001, 2)::DECIMAL(23, 2) AS negative_pct
FROM _articles JOIN _verdicts USING (link)
GROUP BY date, source_id
