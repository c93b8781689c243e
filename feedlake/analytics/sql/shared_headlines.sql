-- uses: _scored
SELECT lower(array_to_string(words, ' ')) AS headline, count(*) AS article_count,
       count(DISTINCT source) AS source_count,
       min(published_at) AS first_published, first(source ORDER BY published_at, source) AS first_source,
       (epoch_us(max(published_at)) - epoch_us(first_published)) // 1000000 AS spread_seconds, min(label) AS label
FROM (SELECT *, regexp_extract_all(title, '[A-Za-z]+') AS words FROM _scored)
WHERE source IS NOT NULL AND len(words) >= 4
GROUP BY headline
HAVING source_count >= 2
