-- The verdict of each link's latest review.
SELECT link, lower(trim(coalesce(title_label, summary_label), ' ')) AS verdict,
       verdict IN ('positive', 'neutral', 'negative') AS is_judged,
       title_label IS NULL AND summary_label IS NOT NULL AS is_fallback
FROM article_reviews
QUALIFY row_number() OVER (PARTITION BY link ORDER BY reviewed_at DESC NULLS LAST, review_id DESC) = 1
