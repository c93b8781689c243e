"""Keyword co-occurrence in headlines, and themes derived from the co-occurrence graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
)

from feedlake import datasets
from feedlake.analytics.keywords import with_keywords
from feedlake.functions.exact import to_wide_decimal
from feedlake.functions.text import content_digest
from feedlake.operators.components import connected_components
from feedlake.operators.word_lookup import WordLookup
from feedlake.session import materialize
from feedlake.sources.inputs import read_input

# Limits each row to roughly TILE_KEYWORDS**2 exploded pairs. Typical titles have far fewer keywords.
TILE_KEYWORDS = 128


def keyword_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keyword pairs that co-occur in at least three headlines, with their lift."""
    return _load_title_keywords(spark, data_dir).pairs(min_titles=3)


def keyword_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster headline keywords into themes using the connected components of strongly co-occurring pairs."""
    return _load_title_keywords(spark, data_dir).themes()


class TitleKeywords:
    """Per-title keyword sets and the document frequency of each keyword."""

    def __init__(
        self,
        articles: DataFrame,
        stop_words: DataFrame,
        tile_keywords: int = TILE_KEYWORDS,
    ):
        titles = with_keywords(articles, "title", stop_words).withColumn(
            "keywords", sort_array("keywords")
        )
        self.titles = materialize(
            titles.select("keywords", size("keywords").alias("length"))
        )
        self.title_count = self.titles.count()
        self.counts = materialize(
            self.titles.select(explode("keywords").alias("keyword"))
            .groupBy("keyword")
            .count()
        )
        self._tile_keywords = tile_keywords

    def pairs(self, min_titles: int) -> DataFrame:
        """Return pairs found in at least ``min_titles`` titles, with their lift. Counts are pre-aggregated map-side."""
        frequent_keywords = self.counts.filter(col("count") >= min_titles)
        titles = self._without_rare_keywords(frequent_keywords)
        is_short = col("length") <= self._tile_keywords
        short_title_keywords = titles.filter(is_short).select(
            "keywords", posexplode("keywords").alias("index", "keyword_a")
        )
        subsequent_keyword = explode(
            F.slice("keywords", col("index") + 2, self._tile_keywords)
        )
        pairs = (
            short_title_keywords.select(
                "keyword_a",
                subsequent_keyword.alias("keyword_b"),
                lit(1).alias("copies"),
            )
            .union(
                self._pairs_of_long_titles(titles.filter(~is_short), frequent_keywords)
            )
            .groupBy("keyword_a", "keyword_b")
            .agg(F.sum("copies").alias("pair_count"))
            .filter(col("pair_count") >= min_titles)
        )
        for side in "ab":
            pairs = pairs.join(
                frequent_keywords.toDF(f"keyword_{side}", f"count_{side}"),
                f"keyword_{side}",
            )
        lift = (
            col("pair_count")
            * float(self.title_count)
            / (col("count_a").cast("double") * col("count_b"))
        )
        return pairs.select(
            "keyword_a",
            "keyword_b",
            "pair_count",
            "count_a",
            "count_b",
            lift.alias("lift"),
        )

    def themes(
        self,
        min_titles: int = 5,
        min_support_denominator: int = 2000,
        min_lift: int = 5,
    ) -> DataFrame:
        """Assign each linked keyword to a theme, named after the most frequent keyword in its connected component."""
        meets_min_lift = (
            to_wide_decimal(col("pair_count")) * self.title_count
            >= to_wide_decimal(col("count_a")) * col("count_b") * min_lift
        )
        pairs = self.pairs(
            max(min_titles, -(-self.title_count // min_support_denominator))
        )
        edges = materialize(
            pairs.filter(meets_min_lift).select(
                col("keyword_a").alias("a"), col("keyword_b").alias("b")
            )
        )
        nodes = materialize(
            edges.select(explode(array("a", "b")).alias("keyword"))
            .groupBy("keyword")
            .agg(count("*").alias("link_count"))
            .join(
                connected_components(edges).withColumnRenamed("node", "keyword"),
                "keyword",
            )
            .join(self.counts, "keyword")
        )
        themes = nodes.groupBy("component").agg(
            F.min(struct(-col("count"), "keyword"))["keyword"].alias("theme"),
            count("*").alias("theme_size"),
        )
        return nodes.join(materialize(themes), "component").select(
            "keyword", "theme", "theme_size", "link_count"
        )

    def _without_rare_keywords(self, frequent_keywords: DataFrame) -> DataFrame:
        """Prune infrequent keywords from each title, since they cannot be part of a frequent pair."""
        lookup = WordLookup(
            frequent_keywords.selectExpr("keyword AS word", "keyword AS value")
        )
        return lookup.attach(self.titles, "kept", col("keywords")).withColumn(
            "keywords", array_compact("kept")
        )

    def _pairs_of_long_titles(
        self, titles: DataFrame, frequent_keywords: DataFrame
    ) -> DataFrame:
        """Generate exact keyword pairs for very long titles, splitting each title across tasks to avoid skew.

        Duplicate titles are processed once and infrequent keywords are dropped. The remaining keywords are
        hashed into buckets, and the bucket pairs are repartitioned across the cluster.
        """
        num_buckets = ceil(size("keywords") / self._tile_keywords)
        buckets = (
            titles.groupBy("keywords")
            .agg(count("*").alias("copies"))
            .withColumns({"title": content_digest("keywords"), "groups": num_buckets})
            .select("title", "copies", "groups", explode("keywords").alias("keyword"))
            .join(frequent_keywords, "keyword", "left_semi")
            .groupBy(
                "title", "copies", pmod(F.hash("keyword"), "groups").alias("group")
            )
            .agg(collect_list("keyword").alias("words"))
        )
        bucket_pairs = buckets.join(
            buckets.toDF("title", "copies", "other_group", "other_words"),
            ["title", "copies"],
        )
        return (
            bucket_pairs.filter(col("group") <= col("other_group"))
            .repartition(
                titles.sparkSession.sparkContext.defaultParallelism,
                "title",
                "group",
                "other_group",
            )
            .withColumn("one", explode("words"))
            .withColumn("other", explode("other_words"))
            .filter((col("group") < col("other_group")) | (col("one") < col("other")))
            .select(least("one", "other"), greatest("one", "other"), "copies")
        )


def _load_title_keywords(spark: SparkSession, data_dir: str) -> TitleKeywords:
    return TitleKeywords(
        datasets.articles(spark, data_dir), read_input(spark, data_dir, "stop_words")
    )
