-- uses: _scored
SELECT CASE grouping(y, q, m) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year'
       ELSE 'all' END AS period_level,
       coalesce(m, q, y, 'all') AS period, grouping(source) = 1 AS all_sources, source,
       count(*) FILTER (label = 'positive') AS positive_count,
       count(*) FILTER (label = 'neutral') AS neutral_count,
       count(*) FILTER (label = 'negative') AS negative_count,
       count(*) AS total_count,
       round(100000 * positive_count // total_count * 0.001, 2)::DECIMAL(23, 2) AS positive_pct,
       round(100000 * neutral_count // total_count * 0.001, 2)::DECIMAL(23, 2) AS neutral_pct,
       round(100000 * negative_count // total_count * 0.001, 2)::DECIMAL(23, 2) AS negative_pct
FROM (SELECT *, strftime(date, '%Y') AS y, y || '-Q' || quarter(date) AS q, strftime(date, '%Y-%m') AS m FROM _scored)
GROUP BY ROLLUP (y, q, m), ROLLUP (source)
HAVING total_count > 0
