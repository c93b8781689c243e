"""Train a log-bilinear language model on a full corpus and score documents by log-probability.

Texts are tokenized into ASCII-lowercased words followed by an end token. The most frequent tokens each get their own
unit (network vocabulary entry). All others share the unknown unit and split its probability by smoothed count, with
one share reserved for unseen tokens. Token probabilities therefore sum to 1 in every context.
"""

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log10

from feedlake.llm.batches import (
    WordBatch,
    to_binary_array,
    to_ragged_bytes,
    split_lowercase_words,
    row_sums,
    slice_text_batches,
)
from feedlake.llm.corpus import select_id_and_text, materialize_compact
from feedlake.llm.log_bilinear import LogBilinear
from feedlake.llm.sharing import broadcast_with_code
from feedlake.llm.vocabulary import (
    MAX_COMMON_WORDS,
    RARE_WORD_CODE,
    RARE_WORDS_DDL,
    CommonWords,
    broadcast_common_words,
    count_words,
    rare_word_frequencies,
    with_rare_word_sums,
)

SMOOTHING = 0.1
UNKNOWN_UNIT = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its training token counts, which stay distributed in a DataFrame."""

    network: LogBilinear
    counts: DataFrame
    common: Broadcast[CommonWords]
    train_tokens: int
    # Smoothed count totals over all tokens, and over the tokens that share the unknown unit.
    total_mass: float
    shared_mass: float


def tokens_of(texts: pa.Array) -> WordBatch:
    """Split each text into words and append the end token, represented by the empty string."""
    words = split_lowercase_words(texts)
    data, byte_offsets = to_ragged_bytes(words.values)
    byte_offsets = np.insert(
        byte_offsets, words.offsets[1:], byte_offsets[words.offsets[1:]]
    )
    return WordBatch(
        to_binary_array(data, byte_offsets),
        words.offsets + np.arange(len(words.offsets)),
    )


def train_language_model(
    docs: DataFrame,
    max_units: int = 32_768,
    context: int = 2,
    dimensions: int = 16,
    classes: int = 128,
    epochs: int = 1,
    seed: int = 0,
    max_common_words: int = MAX_COMMON_WORDS,
) -> LanguageModel:
    """Count and train on every token in the documents. A null text contributes only an end token.

    In each epoch, every task trains a copy of the network on its partition. The copies are averaged in a shuffle,
    weighted by token count, so the result depends on input partitioning but not on task retries. ``max_units`` and
    ``dimensions`` determine the network size. If the input is empty, every token is treated as unseen.
    """
    if (
        min(max_units, context, dimensions, classes) < 1
        or dimensions % 2
        or classes > 65_535
    ):
        raise ValueError(
            "all sizes must be positive, the dimensions even, and the classes at most 65,535"
        )
    texts = select_id_and_text(docs).select("text")
    counts = materialize_compact(count_words(texts, tokens_of))
    train_tokens, vocab_size = counts.agg(
        coalesce(F.sum("count"), lit(0)), F.count("*")
    ).first()
    common_words = broadcast_common_words(counts, max_common_words)

    unit_counts = common_words.value["count"].to_numpy()[: max_units - 1]
    shared_mass = (
        train_tokens
        - int(unit_counts.sum())
        + SMOOTHING * (vocab_size - len(unit_counts) + 1)
    )
    network = LogBilinear(
        np.append(shared_mass, unit_counts + SMOOTHING),
        context,
        dimensions,
        classes,
        seed,
    )
    for epoch in range(epochs):
        rows, deltas = _train_epoch(texts, network, common_words, [seed, epoch])
        network.weights[rows] += deltas / max(train_tokens, 1)
    return LanguageModel(
        network,
        counts,
        common_words,
        train_tokens,
        train_tokens + SMOOTHING * (vocab_size + 1),
        shared_mass,
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score`` for every row.

    Both scores are log10 probabilities of the full text: ``base_score`` uses smoothed unigram counts and ``score``
    uses the model. Perplexity is ``10 ** (-score / n_tokens)``. A null or empty text is scored as just the end token.
    Rows with null or duplicate ids are scored like any others.
    """
    texts = select_id_and_text(docs)
    common_words = model.common
    log_shared_mass = math.log10(model.shared_mass)
    network_bc = broadcast_with_code(docs.sparkSession, model.network)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rare tokens contribute 0 here; their log counts are added after the join below.
        log_counts = np.append(
            np.log10(common_words.value["count"].to_numpy() + SMOOTHING), 0
        )
        for batch in slice_text_batches(batches):
            tokens = tokens_of(batch["text"])
            codes = common_words.value.find(tokens.values)
            units = _codes_to_units(codes, network_bc.value)
            token_log_counts = log_counts[codes]
            unit_log_probs = network_bc.value.log_probabilities(
                network_bc.value.histories(units, tokens.offsets), units
            )
            in_unit_log_probs = np.where(
                units == UNKNOWN_UNIT, token_log_counts - log_shared_mass, 0
            )
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(tokens.offsets),
                "known": row_sums(codes != RARE_WORD_CODE, tokens.offsets),
                "log_counts": row_sums(token_log_counts, tokens.offsets),
                "score": row_sums(
                    unit_log_probs / math.log(10) + in_unit_log_probs, tokens.offsets
                ),
                "rare_words": rare_word_frequencies(tokens, codes),
            }
            yield pa.record_batch(columns)

    count = coalesce("count", lit(0))
    rare_values = {
        "rare_known": (count > 0).cast("int"),
        "rare_log_counts": log10(count + SMOOTHING),
    }
    schema = f"doc_id long, n_tokens long, known double, log_counts double, score double, {RARE_WORDS_DDL}"
    scored = with_rare_word_sums(
        texts.mapInArrow(score_batches, schema), model.counts, rare_values
    )
    log_counts = col("log_counts") + col("rare_log_counts")
    return scored.select(
        "doc_id",
        "n_tokens",
        (col("known") + col("rare_known")).cast("long").alias("n_known"),
        (log_counts - col("n_tokens") * math.log10(model.total_mass)).alias(
            "base_score"
        ),
        (col("score") + col("rare_log_counts")).alias("score"),
    )


def _codes_to_units(codes: np.ndarray, network: LogBilinear) -> np.ndarray:
    return np.where(
        (codes != RARE_WORD_CODE) & (codes < network.units - 1), codes + 1, UNKNOWN_UNIT
    )


def _train_epoch(
    texts: DataFrame,
    network: LogBilinear,
    common_words: Broadcast[CommonWords],
    seed: list[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of updated weight rows and their deltas summed over tasks, weighted by task token count."""
    network_bc = broadcast_with_code(texts.sparkSession, network)
    columns = [f"change_{n}" for n in range(network.weights.shape[1])]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_network, n_tokens = copy.deepcopy(network_bc.value), 0
        squared_grads = np.zeros(len(local_network.weights), np.float32)
        rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
        for batch in slice_text_batches(batches):
            tokens = tokens_of(batch["text"])
            units = _codes_to_units(
                common_words.value.find(tokens.values), local_network
            )
            local_network.learn(
                local_network.histories(units, tokens.offsets),
                units,
                squared_grads,
                rng,
            )
            n_tokens += len(units)
        deltas = local_network.weights - network_bc.value.weights
        rows = np.flatnonzero(deltas.any(axis=1))
        yield pa.record_batch(
            [rows, *(n_tokens * column.astype(float) for column in deltas[rows].T)],
            ["row", *columns],
        )

    deltas = texts.mapInArrow(
        train_partition,
        ", ".join(["row long", *(f"{name} double" for name in columns)]),
    )
    sums = (
        deltas.groupBy("row")
        .agg(*(F.sum(name).alias(name) for name in columns))
        .toArrow()
    )
    network_bc.unpersist()
    return sums["row"].to_numpy(), np.stack(
        [sums[name].to_numpy() for name in columns], axis=1
    )
