-- uses: _articles
SELECT id, clean_id, link, published_at, published_local, source, summary, title, load_timestamp FROM _articles
