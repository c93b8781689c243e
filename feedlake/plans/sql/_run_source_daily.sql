-- The daily source fact as each run computes it.
-- uses: _run_scored
SELECT date, source_id,
       count(*) FILTER (label = 'positive') AS positive_count,
       count(*) FILTER (label = 'neutral') AS neutral_count,
       count(*) FILTER (label = 'negative') AS negative_count,
       count(*) AS total_count,
       round(100000 * positive_count // total_count * 0.001, 2)::DECIMAL(23, 2) AS positive_pct,
       round(100000 * neutral_count // total_count * 0.001, 2)::DECIMAL(23, 2) AS neutral_pct,
       round(100000 * negative_count // total_count * 0.001, 2)::DECIMAL(23, 2) AS negative_pct,
       date || '_' || source_id AS date_source,
       run
FROM _run_scored
GROUP BY run, date, source_id
