-- uses: _scored
WITH RECURSIVE days AS (
    SELECT source_id, date, count(*) AS article_count, avg(tone) AS net_sentiment,
           lag(date) OVER (PARTITION BY source_id ORDER BY date) AS previous
    FROM _scored
    GROUP BY source_id, date
), line AS (
    SELECT *, net_sentiment AS smoothed FROM days WHERE previous IS NULL
    UNION ALL
    SELECT d.*, d.net_sentiment + 0.8 ** (d.date - line.date) * (smoothed - d.net_sentiment)
    FROM line JOIN days d ON d.source_id IS NOT DISTINCT FROM line.source_id AND d.previous = line.date
)
SELECT * EXCLUDE (previous) FROM line
