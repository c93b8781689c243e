"""Sparse article-keyword matrix, stored in blocks for efficient iterative training."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from feedlake.session import materialize


class KeywordBlock:
    """Task-local view of a block: the article and word index of each occurrence, plus the joined per-word rows."""

    def __init__(self, block: pa.Table, words: pa.Table):
        articles = block["articles"][0].values
        self.keys = block["keys"][0].values
        self.words = words.sort_by("number")
        self.word_of = articles.flatten().to_numpy()
        self.article_of = articles.value_parent_indices().to_numpy()

    def sum_by_article(self, word_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.article_of, word_values[self.word_of], len(self.keys))

    def sum_by_word(self, article_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.word_of, article_values[self.article_of])

    def project(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return word weights, per-article L2 normalization factors and article vectors (dimensions x articles)."""
        weights = self.words["weight"].fill_null(0.0).to_numpy()
        non_null_vectors = lists_to_matrix(self.words["vector"].drop_null())
        vectors = np.zeros((len(weights), non_null_vectors.shape[1]))
        vectors[self.words["vector"].is_valid().to_numpy()] = non_null_vectors
        scales = np.maximum(self.sum_by_article(weights**2), 1e-12) ** -0.5
        return (
            weights,
            scales,
            np.array(
                [scales * self.sum_by_article(weights * column) for column in vectors.T]
            ),
        )


class KeywordMatrix:
    """Article ``keywords`` arrays, stored as one independently dictionary-encoded block per Arrow batch.

    Each pass joins values to keywords once per block rather than once per article, so frequent keywords do not
    cause skew and the vocabulary size is unbounded. Blocks use four bytes per keyword occurrence.
    """

    def __init__(self, articles: DataFrame, key: str | None = None):
        df = articles.select(
            "keywords", (col(key) if key else lit(None)).cast("string").alias("key")
        )
        blocks_df = df.mapInArrow(
            _encode_blocks,
            "words array<string>, articles array<array<int>>, keys array<string>",
        )
        self._blocks = materialize(
            blocks_df.withColumn("block", monotonically_increasing_id())
        )
        self._key = key

    def pass_through_articles(self, values_df: DataFrame, average: bool) -> DataFrame:
        """Sum or average keyword ``value`` per article, then sum the article results per keyword.

        The result has ``keyword``, ``article_count`` and ``total`` columns. Missing values are treated as 0.
        """

        def aggregate_block(block: KeywordBlock) -> pa.Table:
            article_values = block.sum_by_article(
                block.words["value"].fill_null(0.0).to_numpy()
            )
            if average:
                article_values /= np.maximum(
                    np.bincount(block.article_of, minlength=len(article_values)), 1
                )
            counts = np.bincount(block.word_of)
            totals = block.sum_by_word(article_values)
            return pa.table(
                {
                    "keyword": block.words["keyword"],
                    "article_count": counts,
                    "total": totals,
                }
            )

        schema = "keyword string, article_count bigint, total double"
        partials = self._map_blocks(
            values_df.select("keyword", "value"), aggregate_block, schema
        ).groupBy("keyword")
        return partials.agg(
            F.sum("article_count").alias("article_count"), F.sum("total").alias("total")
        )

    def pass_vectors(self, words: DataFrame, dimensions: int) -> DataFrame:
        """Replace each word's ``vector`` with the weighted sum of ``article_vectors`` for articles containing it."""

        def aggregate_block(block: KeywordBlock) -> pa.Table:
            weights, scales, projected = block.project()
            totals = np.stack(
                [weights * block.sum_by_word(scales * row) for row in projected], axis=1
            )
            return pa.table(
                {
                    "keyword": block.words["keyword"],
                    "weight": weights,
                    "vector": matrix_to_lists(totals),
                }
            )

        partials_df = self._map_blocks(
            words,
            aggregate_block,
            "keyword string, weight double, vector array<double>",
        )
        sum_exprs = ", ".join(f"sum(vector[{i}])" for i in range(dimensions))
        return partials_df.groupBy("keyword", "weight").agg(
            expr(f"array({sum_exprs})").alias("vector")
        )

    def article_vectors(self, words: DataFrame) -> DataFrame:
        """Return each article's key and ``vector``: the sum of its word vectors with L2-normalized weights."""

        def project_block(block: KeywordBlock) -> pa.Table:
            return pa.table(
                {"key": block.keys, "vector": matrix_to_lists(block.project()[2].T)}
            )

        return self._map_blocks(
            words, project_block, "key string, vector array<double>"
        ).toDF(self._key, "vector")

    def _map_blocks(
        self, words: DataFrame, func: Callable[[KeywordBlock], pa.Table], schema: str
    ) -> DataFrame:
        word_index_df = self._blocks.selectExpr(
            "block AS of_block", "posexplode(words) AS (number, keyword)"
        )
        grouped_blocks = self._blocks.drop("words").groupBy("block")
        cogrouped = grouped_blocks.cogroup(
            word_index_df.join(words, "keyword", "left").groupBy("of_block")
        )
        return cogrouped.applyInArrow(
            lambda block, block_words: func(KeywordBlock(block, block_words)), schema
        )


def lists_to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(list_array)).reshape(len(list_array), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoded = batch["keywords"].values.dictionary_encode()
        if len(encoded) > 0:
            articles = pa.ListArray.from_arrays(
                batch["keywords"].offsets, encoded.indices
            )
            columns = {
                "words": encoded.dictionary,
                "articles": articles,
                "keys": batch["key"],
            }
            yield pa.record_batch(
                {name: _to_single_row_list(values) for name, values in columns.items()}
            )


def _to_single_row_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)
