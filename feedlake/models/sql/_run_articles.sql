-- The articles as each of three runs sees them. Run 3 sees all deliveries.
-- uses: _deliveries
SELECT run, id, link, source, title, published_at, published_local, load_timestamp, feed_url,
       regexp_replace(summary_html, '<[^>]+>', '', 'g') AS summary,
       md5(link) AS clean_id,
       md5(source) AS source_id,
       md5(coalesce(link, '') || '-' || strftime(timezone('UTC', published_at), '%Y-%m-%d %H:%M:%S.%g')) AS event_id,
       published_local::DATE AS date,
       strftime(published_local, '%Y%m%d')::INT AS date_key
FROM _deliveries
JOIN (VALUES (1, TIMESTAMPTZ '2024-02-01 00:00:00+00'), (2, '2024-03-01 00:00:00+00'), (3, 'infinity'))
     runs (run, cutoff)
  ON load_timestamp < cutoff
QUALIFY row_number() OVER (
    PARTITION BY run, link
    ORDER BY load_timestamp DESC, id DESC NULLS LAST, rss_entry DESC NULLS LAST, feed_url DESC NULLS LAST) = 1
