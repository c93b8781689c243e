"""Reporting views, defined as SQL text so that Spark resolves them on every read."""

SOURCE_SENTIMENT_VIEW = """
SELECT fact.date, fact.source_id, sources.source_name,
       positive_count, neutral_count, negative_count, total_count,
       positive_pct, neutral_pct, negative_pct
FROM {source_daily} AS fact
LEFT JOIN {source_dimension} AS sources ON fact.source_id = sources.source_id
ORDER BY fact.date DESC NULLS FIRST, sources.source_name ASC NULLS LAST
"""


def _label_pct_sql(label: str) -> str:
    unrounded_pct = f"try_divide(100.0 * sum({label}_count), sum(total_count))"
    return (
        f"CAST(coalesce(round({unrounded_pct}, 2), 0) AS decimal(23,2)) AS {label}_pct"
    )


# Percentages are recomputed from the summed counts, never averaged.
SOURCE_NAME_ROLLUP_VIEW = f"""
SELECT date, source_name,
       sum(positive_count) AS positive_count, sum(neutral_count) AS neutral_count,
       sum(negative_count) AS negative_count, sum(total_count) AS total_count,
       {_label_pct_sql("positive")}, {_label_pct_sql("neutral")}, {_label_pct_sql("negative")}
FROM {{source_sentiment}}
GROUP BY date, source_name
ORDER BY date DESC NULLS FIRST, source_name ASC NULLS LAST
"""
