-- uses: _deliveries
SELECT id, link, published_at, published_local, source, summary_html, title, load_timestamp FROM _deliveries
