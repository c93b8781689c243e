-- uses: _mentions
WITH titles AS (
    SELECT event_id, keyword, count(*) OVER (PARTITION BY keyword) AS n FROM _mentions WHERE in_title
)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS pair_count, a.n AS count_a, b.n AS count_b,
       count(*) * (SELECT count(*) FROM _articles) / (a.n * b.n) AS lift
FROM titles a JOIN titles b ON a.event_id = b.event_id AND a.keyword < b.keyword
GROUP BY a.keyword, b.keyword, a.n, b.n
HAVING pair_count >= 3
