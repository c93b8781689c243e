-- uses: _scored
WITH weekly AS (
    SELECT date_trunc('week', date)::DATE AS week_start, source_id, count(*) AS n, avg(tone) AS m
    FROM _scored GROUP BY ALL
), overall AS (
    SELECT date_trunc('week', date)::DATE AS week_start, count(*) AS n, avg(tone) AS m FROM _scored GROUP BY ALL
), paired AS (
    SELECT coalesce(a.week_start, b.week_start + 7) AS week_start, coalesce(a.source_id, b.source_id) AS source_id,
           coalesce(a.n, 0) AS article_count, coalesce(b.n, 0) AS previous_count,
           coalesce(a.m, b.m) AS m, coalesce(b.m, a.m) AS m0
    FROM weekly a
    FULL JOIN weekly b ON a.week_start = b.week_start + 7 AND a.source_id IS NOT DISTINCT FROM b.source_id
)
SELECT p.week_start, source_id, article_count, previous_count,
       article_count / this.n * (p.m - m0) AS tone_effect,
       (article_count / this.n - previous_count / earlier.n) * (m0 - earlier.m) AS mix_effect
FROM paired p
JOIN overall this ON this.week_start = p.week_start
JOIN overall earlier ON earlier.week_start = p.week_start - 7
