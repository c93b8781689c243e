-- uses: _articles
SELECT event_id, title, summary, source_id, published_at FROM _articles ORDER BY event_id LIMIT 5000
