-- uses: _articles
SELECT a.link, id, clean_id, published_at, source, summary, title, load_timestamp, delivery_count, first_loaded
FROM _articles a
JOIN (SELECT link, count(*) AS delivery_count, min(load_timestamp) AS first_loaded FROM _deliveries GROUP BY link) d
  ON a.link IS NOT DISTINCT FROM d.link
