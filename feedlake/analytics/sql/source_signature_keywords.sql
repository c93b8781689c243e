-- uses: _mentions
WITH counts AS (
    SELECT source, keyword, count(*) AS source_count,
           (sum(count(*)) OVER (PARTITION BY keyword))::BIGINT AS overall_count,
           source_count * source_count / overall_count AS weight
    FROM _articles JOIN _mentions USING (event_id)
    GROUP BY source, keyword
)
SELECT source, (row_number() OVER (PARTITION BY source ORDER BY weight DESC, keyword))::INT AS position,
       keyword, source_count, overall_count, weight
FROM counts
WHERE source IS NOT NULL AND source_count >= 2
QUALIFY position <= 10
