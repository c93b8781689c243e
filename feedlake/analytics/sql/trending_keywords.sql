-- uses: _mentions
WITH weeks AS (
    SELECT date_trunc('week', date)::DATE AS week_start, keyword, count(*) AS n
    FROM _articles JOIN _mentions USING (event_id)
    WHERE in_title
    GROUP BY ALL
), compared AS (
    SELECT w.week_start, w.keyword, w.n AS article_count, coalesce(p.n, 0) AS previous_count,
           (article_count + 1) / (previous_count + 1) AS growth
    FROM weeks w LEFT JOIN weeks p ON p.keyword = w.keyword AND p.week_start = w.week_start - 7
)
SELECT week_start,
       (row_number() OVER (PARTITION BY week_start ORDER BY growth DESC, article_count DESC, keyword))::INT AS position,
       keyword, article_count, previous_count, growth
FROM compared
WHERE article_count >= 3 AND article_count > previous_count
QUALIFY position <= 10
