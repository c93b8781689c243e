"""Language identification with a byte-level convolutional network trained on the corpus's own labels."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    xxhash64,
)

from feedlake.llm.batches import slice_text_batches
from feedlake.llm.byte_network import WINDOW_BYTES, ByteNetwork, split_into_windows
from feedlake.llm.corpus import text_or_empty
from feedlake.llm.sharing import broadcast_with_code
from feedlake.session import materialize

UNDETERMINED = "und"
LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageClassifier:
    languages: list[str]
    network: ByteNetwork

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's language by averaging the probabilities of its windows, weighted by byte length."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_rows = np.flatnonzero(
            pc.match_substring_regex(texts, LETTER).to_numpy(zero_copy_only=False)
        )
        if self.languages and len(valid_rows):
            windows, rows, sizes = split_into_windows(
                pc.ascii_lower(texts.take(valid_rows))
            )
            sums = np.stack(
                [
                    np.bincount(rows, sizes * probs)
                    for probs in self.network.probabilities(windows).T
                ]
            )
            labels[valid_rows] = np.array(self.languages, object)[sums.argmax(axis=0)]
            scores[valid_rows] = sums.max(axis=0) / sums.sum(axis=0)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang_pred", "score"]
        )


def train_language_classifier(
    docs: DataFrame,
    max_examples: int = 16_384,
    windows_per_document: int = 4,
    steps: int = 1000,
    seed: int = 0,
) -> LanguageClassifier:
    """Train a classifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    Samples at most ``max_examples`` 128-byte windows, with an equal quota per language, from random offsets in
    documents selected by hash. This bounds the data collected to the driver and is independent of partitioning.
    If no rows qualify, the classifier has no languages.
    """
    examples = _sample_training_examples(
        docs, max_examples, windows_per_document, seed
    ).toArrow()
    examples = examples.sort_by([("lang", "ascending"), ("excerpt", "ascending")])
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = ByteNetwork(len(languages), rng)
    if len(languages):
        windows, rows, _ = split_into_windows(
            pc.ascii_lower(examples["excerpt"].combine_chunks().view(pa.string()))
        )
        network.fit(windows, labels[rows], steps, rng)
    return LanguageClassifier(languages.tolist(), network)


def identify_languages(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1) to every row, using only its full text and without a shuffle.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the classifier has no
    languages. Ties are broken alphabetically.
    """
    inputs = docs.drop("lang_pred", "score")
    predicted = inputs.select(
        struct("*").alias("row"),
        _build_prediction_column(docs.sparkSession, classifier).alias("found"),
    )
    return predicted.select("row.*", "found.*")


def filter_by_language_score(
    docs: DataFrame, classifier: LanguageClassifier, min_score: float = 0.4
) -> DataFrame:
    """Return the rows, unchanged, whose text contains a letter and has a language score of at least ``min_score``.

    The default accepts an even mix of two languages. If the classifier has no languages, only a letter is required.
    """
    if not classifier.languages:
        return docs.filter(text_or_empty().rlike(LETTER))
    score = _build_prediction_column(docs.sparkSession, classifier)["score"]
    return docs.filter(score >= min_score if min_score > 0 else score > 0)


def _build_prediction_column(
    spark: SparkSession, classifier: LanguageClassifier
) -> Column:
    classifier_bc = broadcast_with_code(spark, classifier)

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        batches = slice_text_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [classifier_bc.value.predict(batch["text"]) for batch in batches]
        )

    return predict(text_or_empty())


def _sample_training_examples(
    docs: DataFrame, max_examples: int, windows_per_document: int, seed: int
) -> DataFrame:
    labelled = docs.select(
        "doc_id",
        col("lang").cast("string").alias("lang"),
        text_or_empty().alias("text"),
    )
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(LETTER))
    labelled = labelled.withColumn("lot", xxhash64("doc_id", "text", lit(seed)))
    doc_counts = materialize(
        labelled.groupBy("lang").agg(approx_count_distinct("lot").alias("documents"))
    )
    n_languages = doc_counts.count()
    if n_languages > max_examples:
        raise ValueError(
            f"{n_languages} languages cannot be learned from {max_examples} examples"
        )
    quota = max_examples // max(n_languages, 1)

    # Pre-sample about twice the documents needed for each language's quota to keep the window partitions small.
    sampled = pmod("lot", "documents") < 2 * quota / windows_per_document + 32
    sampled = labelled.join(broadcast(doc_counts), "lang").filter(sampled)
    draws = sampled.withColumn(
        "draw", explode(sequence(lit(1), lit(windows_per_document)))
    )
    start = (
        pmod(
            xxhash64("lot", "draw"),
            greatest(octet_length("text") - WINDOW_BYTES + 1, lit(1)),
        )
        + 1
    )
    excerpt = substring(
        col("text").cast("binary"), start.cast("int"), lit(WINDOW_BYTES)
    )
    excerpts = draws.select("lang", excerpt.alias("excerpt")).distinct()
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(xxhash64("excerpt"), "excerpt")
    )
    return excerpts.withColumn("rank", rank).filter(col("rank") <= quota).drop("rank")
