-- uses: _scored
WITH largest AS (
    SELECT source FROM _scored WHERE source IS NOT NULL GROUP BY source ORDER BY count(*) DESC, source LIMIT 50
), moods AS (
    SELECT source, date, sum(tone) / count(*) AS mood FROM _scored JOIN largest USING (source) GROUP BY ALL
)
SELECT a.source AS source_a, b.source AS source_b, count(*) AS shared_days,
       if(count(DISTINCT a.mood) > 1 AND count(DISTINCT b.mood) > 1, corr(a.mood, b.mood), NULL) AS correlation
FROM moods a JOIN moods b ON a.date = b.date AND a.source < b.source
GROUP BY ALL
HAVING shared_days >= 10
