-- uses: _deliveries
WITH objects AS (
    SELECT entry, load_timestamp FROM _deliveries WHERE json_type(entry) = 'OBJECT'
), fields AS (
    SELECT load_timestamp, item.key AS field,
           CASE WHEN item.type = 'VARCHAR' THEN 'string'
                WHEN item.type IN ('BOOLEAN', 'ARRAY', 'OBJECT', 'NULL') THEN lower(item.type)
                ELSE 'number'
           END AS json_type
    FROM objects, json_each(entry) item
)
SELECT field, json_type, count(*) AS delivery_count,
       round(100000 * delivery_count // (SELECT count(*) FROM objects) * 0.001, 2)::DECIMAL(23, 2) AS pct,
       min(load_timestamp) AS first_loaded, max(load_timestamp) AS last_loaded,
       field IN ('title', 'summary', 'link', 'published', 'source') AND json_type IN ('string', 'null') AS expected
FROM fields
GROUP BY field, json_type
