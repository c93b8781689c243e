-- The latest delivery of each link, with its keys.
-- uses: _run_articles
SELECT * FROM _run_articles WHERE run = 3
