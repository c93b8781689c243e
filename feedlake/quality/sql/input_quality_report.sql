-- uses: _deliveries
WITH checked (table_name, column_name, checks, entries) AS (
    SELECT 'deliveries', 'id', ['not_null', 'unique'], list(id) FROM _deliveries
    UNION ALL SELECT 'deliveries', 'link', ['not_null', 'unique'], list(link) FROM _deliveries
    UNION ALL SELECT 'deliveries', 'title', ['not_null'], list(title) FROM _deliveries
    UNION ALL SELECT 'deliveries', 'source', ['not_null'], list(source) FROM _deliveries
    UNION ALL SELECT 'landing_files', 'file_path', ['unique'], list(file_path) FROM landing_files
    UNION ALL SELECT 'article_reviews', 'link', ['not_null', 'unique', 'relationships'], list(link) FROM article_reviews
    UNION ALL SELECT 'seen_links', 'link', ['relationships'], list(link) FROM seen_links
), cells AS (
    SELECT table_name, column_name, checks, unnest(entries) AS value, 1 AS copies FROM checked
    UNION ALL SELECT table_name, column_name, checks, NULL, 0 FROM checked
), judged AS (
    SELECT *,
           CASE WHEN value IS NULL THEN if(check_name = 'not_null', n, 0)
                WHEN check_name = 'unique' AND n > 1 THEN 1
                WHEN check_name = 'relationships' AND NOT EXISTS (FROM _deliveries WHERE link = value) THEN n
                ELSE 0
           END AS failing
    FROM (SELECT * EXCLUDE (copies), sum(copies) AS n FROM cells GROUP BY ALL), unnest(checks) AS listed (check_name)
)
SELECT table_name, column_name, check_name, sum(failing)::BIGINT AS failures, sum(n)::BIGINT AS row_count,
       min(value) FILTER (failing > 0) AS example
FROM judged
GROUP BY ALL
