"""Schemas of the input and warehouse tables, as mappings from column name to Spark SQL type."""

from pyspark.sql import DataFrame, SparkSession

Schema = dict[str, str]

ENTRY_FIELDS = ("title", "summary", "link", "published", "source")
ENTRY_SCHEMA: Schema = dict.fromkeys(ENTRY_FIELDS, "string")

INPUT_SCHEMAS: dict[str, Schema] = {
    "feed_polls": {
        "poll_id": "bigint",
        "feed_url": "string",
        "polled_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
    "seen_links": {"link": "string"},
    "queue_messages": {
        "message_no": "bigint",
        "queue_name": "string",
        "received_at": "timestamp",
        "body": "string",
    },
    "landing_files": {
        "file_path": "string",
        "landed_at": "timestamp",
        "file_text": "string",
    },
    "feed_staging": {
        "id": "string",
        "rss_entry": "string",
        "load_timestamp": "timestamp",
        "feed_url": "string",
    },
    "article_reviews": {
        "review_id": "bigint",
        "link": "string",
        "reviewed_at": "timestamp",
        "title_label": "string",
        "summary_label": "string",
    },
    "polarity_lexicon": {
        "word": "string",
        "polarity": "decimal(3,2)",
        "modifier": "decimal(3,2)",
    },
    "classifier_weights": {
        "token": "string",
        "class_name": "string",
        "weight": "decimal(6,3)",
    },
    "watch_terms": {"term": "string", "topic": "string"},
    "stop_words": {"word": "string"},
}

STAGING_SCHEMA: Schema = INPUT_SCHEMAS["feed_staging"] | {"file_path": "string"}
QUARANTINE_SCHEMA: Schema = INPUT_SCHEMAS["feed_staging"] | {"reasons": "array<string>"}

# Spark timestamps do not retain the UTC offset, so the publisher's local time is stored separately.
PUBLICATION_TIME_SCHEMA: Schema = {
    "published_at": "timestamp",
    "published_local": "timestamp_ntz",
}
WORD_COUNTS_SCHEMA: Schema = {"title_word_count": "int", "summary_word_count": "int"}

# Persisted for downstream stages, which use them as tie-breakers and to populate each source's URL.
PROVENANCE_COLUMNS = ("rss_entry", "feed_url")

BASE_SCHEMA: Schema = {
    "id": "string",
    "link": "string",
    **PUBLICATION_TIME_SCHEMA,
    "source": "string",
    "summary_html": "string",
    "title": "string",
    "load_timestamp": "timestamp",
    "rss_entry": "string",
    "feed_url": "string",
}

CLEAN_SCHEMA: Schema = {
    "id": "string",
    "clean_id": "string",
    "link": "string",
    **PUBLICATION_TIME_SCHEMA,
    "source": "string",
    "summary": "string",
    "title": "string",
    "load_timestamp": "timestamp",
    "feed_url": "string",
}

SOURCE_DIMENSION_SCHEMA: Schema = {
    "source_id": "string",
    "source_name": "string",
    "domain": "string",
    "feed_url": "string",
    "first_seen": "timestamp",
    "last_seen": "timestamp",
    "active_flag": "boolean",
    "load_timestamp": "timestamp",
}

DATE_DIMENSION_SCHEMA: Schema = {
    "date_key": "int",
    "full_date": "date",
    "year": "int",
    "month": "int",
    "day": "int",
    "quarter": "int",
    "day_of_week": "int",
    "is_weekend": "boolean",
}

EVENTS_SCHEMA: Schema = {
    "event_id": "string",
    "source_id": "string",
    "date_key": "int",
    "link": "string",
    "title": "string",
    "summary": "string",
    **PUBLICATION_TIME_SCHEMA,
    "load_timestamp": "timestamp",
    **WORD_COUNTS_SCHEMA,
}

ENRICHED_SCHEMA: Schema = {
    "event_id": "string",
    "title": "string",
    "summary": "string",
    "source_id": "string",
    "date_key": "int",
    **PUBLICATION_TIME_SCHEMA,
    "load_timestamp": "timestamp",
    **WORD_COUNTS_SCHEMA,
    "engagement_score": "decimal(16,6)",
    "published_hour": "int",
}

SCORES_SCHEMA: Schema = {
    "title_sentiment_score": "double",
    "summary_sentiment_score": "double",
    "title_sentiment_label": "string",
    "summary_sentiment_label": "string",
}
SENTIMENT_SCHEMA: Schema = ENRICHED_SCHEMA | SCORES_SCHEMA

CLASSIFIER_INPUT_SCHEMA: Schema = {
    "event_id": "string",
    "title": "string",
    "summary": "string",
    "source_id": "string",
    "published_at": "timestamp",
}
PREDICTIONS_SCHEMA: Schema = CLASSIFIER_INPUT_SCHEMA | {
    "predicted_label": "int",
    "predicted_sentiment": "string",
    "confidence": "double",
}

LABEL_SHARES_SCHEMA: Schema = {
    "positive_count": "bigint",
    "neutral_count": "bigint",
    "negative_count": "bigint",
    "total_count": "bigint",
    "positive_pct": "decimal(23,2)",
    "neutral_pct": "decimal(23,2)",
    "negative_pct": "decimal(23,2)",
}
DAILY_TRENDS_SCHEMA: Schema = {"date": "date", **LABEL_SHARES_SCHEMA}
SOURCE_DAILY_SCHEMA: Schema = {
    "date": "date",
    "source_id": "string",
    **LABEL_SHARES_SCHEMA,
    "date_source": "string",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select only the schema's columns, in order, and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        )
    )


def build_empty_query(schema: Schema) -> str:
    """Build a query that the optimizer knows is empty, so that joins and unions with it are optimized away."""
    null_columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    )
    return f"SELECT {null_columns} WHERE false"


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    return spark.sql(build_empty_query(schema))
