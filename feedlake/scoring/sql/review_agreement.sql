WITH labels AS (
    SELECT review_id, link, lower(trim(coalesce(title_label, summary_label), ' ')) AS label
    FROM article_reviews
    WHERE label IN ('positive', 'neutral', 'negative')
)
SELECT one.label, count(DISTINCT link) AS link_count, count(DISTINCT one.review_id) AS review_count,
       sum((one.label = other.label)::INT / (SELECT count(*) - 1 FROM labels WHERE labels.link = one.link))
           / review_count AS agreement
FROM labels one JOIN labels other USING (link)
WHERE one.review_id <> other.review_id
GROUP BY one.label
