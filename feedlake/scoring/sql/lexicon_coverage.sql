-- uses: _scored
SELECT source, count(*) AS article_count, sum(tokens)::BIGINT AS token_count, sum(matches)::BIGINT AS matched_count,
       count(*) FILTER (label = 'neutral') AS neutral_titles, count(*) FILTER (title_matches = 0) AS blind_titles,
       round(100000 * matched_count // nullif(token_count, 0) * 0.001, 2)::DECIMAL(23, 2) AS matched_pct
FROM _scored
GROUP BY source
