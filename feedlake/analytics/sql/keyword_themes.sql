-- uses: keyword_pairs
WITH RECURSIVE strong AS (
    SELECT * FROM keyword_pairs
    WHERE pair_count >= 5 AND pair_count * 2000 >= (SELECT count(*) FROM _articles) AND lift >= 5
), links AS (
    SELECT keyword_a AS keyword, keyword_b AS other, count_b AS titles FROM strong
    UNION ALL
    SELECT keyword_b, keyword_a, count_a FROM strong
), reach AS (
    SELECT * FROM links
    UNION
    SELECT reach.keyword, links.other, links.titles FROM reach JOIN links ON links.keyword = reach.other
)
SELECT keyword, first(other ORDER BY titles DESC, other) AS theme, count(*) AS theme_size,
       (SELECT count(*) FROM links WHERE links.keyword = reach.keyword) AS link_count
FROM reach
GROUP BY keyword
