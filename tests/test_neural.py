"""Tests for language model inference, using a synthetic ONNX model with a few hard-coded word embeddings."""

import json
import math
from datetime import date
from pathlib import Path

import numpy as np
import pytest

from feedlake.learning.semantic_topics import discover_topics_by_meaning
from feedlake.scoring import neural
from feedlake.scoring.jobs import predict_with_transformer
from tests.support import add_input_file, delivery, create_df, collect_records, values

tokenizers = pytest.importorskip("tokenizers")
pytest.importorskip("onnxruntime")

# The padding embedding is deliberately large so that unmasked padding produces clearly wrong results.
VECTORS = {
    "[PAD]": (99, -99),
    "[UNK]": (0, 0),
    "[CLS]": (0, 0),
    "good": (0, 2),
    "bad": (2, 0),
}
FLOAT, INT64 = 1, 7


def encode_protobuf(*fields: tuple) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""

    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    def encode_field(number: int, value: int | str | bytes) -> bytes:
        if isinstance(value, int):
            return encode_varint(number << 3) + encode_varint(value)
        return (
            encode_varint(number << 3 | 2)
            + encode_varint(len(value))
            + (value.encode() if isinstance(value, str) else value)
        )

    return b"".join(encode_field(*pair) for pair in fields)


def save_model(model_dir: Path, labels: list[str] | None = None) -> str:
    """Save an encoder that looks up token embeddings or, given labels, a classifier that sums unmasked embeddings."""

    def make_node(
        operator: str, inputs: list[str], output: str, *attributes: bytes
    ) -> tuple:
        return 1, encode_protobuf(
            *((1, name) for name in inputs),
            (2, output),
            (4, operator),
            *((5, a) for a in attributes),
        )

    def make_tensor_info(name: str, element_type: int) -> bytes:
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, element_type)))))
        )

    weights = np.array(list(VECTORS.values()), "<f4")
    graph = [
        (
            5,
            encode_protobuf(
                (1, len(VECTORS)),
                (1, 2),
                (2, FLOAT),
                (8, "weights"),
                (9, weights.tobytes()),
            ),
        ),
        (11, make_tensor_info("input_ids", INT64)),
        (11, make_tensor_info("attention_mask", INT64)),
        (12, make_tensor_info("logits" if labels else "tokens", FLOAT)),
        make_node("Gather", ["weights", "input_ids"], "tokens"),
        make_node(
            "Cast",
            ["attention_mask"],
            "mask",
            encode_protobuf((1, "to"), (3, FLOAT), (20, 2)),
        ),
        make_node(
            "Einsum",
            ["tokens", "mask"],
            "logits",
            encode_protobuf((1, "equation"), (4, "btc,bt->bc"), (20, 3)),
        ),
    ]
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({w: i for i, w in enumerate(VECTORS)}, "[UNK]")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.TemplateProcessing(
        "[CLS] $A", special_tokens=[("[CLS]", 2)]
    )
    tokenizer.save(str(model_dir / "tokenizer.json"))
    (model_dir / "model.onnx").write_bytes(
        encode_protobuf(
            (1, 8),
            (7, encode_protobuf((2, "toy"), *graph)),
            (8, encode_protobuf((2, 17))),
        )
    )
    config = {"id2label": dict(enumerate(labels or [])), "max_position_embeddings": 4}
    (model_dir / "config.json").write_text(json.dumps(config))
    return str(model_dir)


def test_transformer_predicts_sentiment_from_cleaned_text(spark, data_dir, tmp_path):
    titles = ["GOOD!", "bad www.good.example bad", None]
    add_input_file(
        data_dir,
        "feed_staging",
        [delivery(str(number), title=title) for number, title in enumerate(titles)],
    )
    predictions_df = predict_with_transformer(
        spark, data_dir, save_model(tmp_path, ["Negative", "positive"])
    )
    assert values(
        predictions_df, "title", "predicted_sentiment", "predicted_label", "confidence"
    ) == [
        (None, "NEGATIVE", -1, 0.5),
        (titles[0], "POSITIVE", 1, pytest.approx(1 / (1 + math.exp(-2)))),
        (titles[1], "NEGATIVE", -1, pytest.approx(1 / (1 + math.exp(-4)))),
    ]


def test_embedding_covers_full_text_and_is_independent_of_batch(spark, tmp_path):
    expected = {
        None: [0, 0],
        "good": [0, 1],
        "bad x good": [0.5, 0.5],
        "x x x x x x good": [0, 0.2],
    }
    expected |= {f"bad word{number} good": [0.5, 0.5] for number in range(40)}
    model = neural.LanguageModel(spark, save_model(tmp_path))
    texts_df = create_df(
        spark, [(text,) for text in [*expected, "good"]], "text string"
    ).coalesce(1)
    for row in collect_records(texts_df.withColumn("vector", model.vectors("text"))):
        assert row["vector"] == pytest.approx(expected[row["text"]])


def test_rejects_model_too_large_to_broadcast(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(neural, "MAX_MODEL_BYTES", 100)
    with pytest.raises(ValueError, match="broadcast"):
        neural.LanguageModel(spark, save_model(tmp_path))


def test_flags_topic_with_rising_share_as_emerging(spark, data_dir, tmp_path):
    weekly_counts = [
        ("2024-01-01", "good", 18),
        ("2024-01-01", "bad", 2),
        ("2024-01-09", "good", 5),
        ("2024-01-09", "bad", 15),
    ]
    rows = [
        delivery(f"{day}{title}{n}", title=title, published=day)
        for day, title, count in weekly_counts
        for n in range(count)
    ]
    add_input_file(
        data_dir, "feed_staging", [*rows, delivery("empty", title=None, summary=None)]
    )
    topics_df = discover_topics_by_meaning(
        spark, data_dir, save_model(tmp_path), topic_count=2
    )
    named_topics_df = topics_df.selectExpr("*", "topic_keywords[0] AS name")
    assert values(
        named_topics_df,
        "name",
        "week_start",
        "share_pct",
        "baseline_share_pct",
        "is_emerging",
    ) == [
        ("bad", date(2024, 1, 1), 10, None, False),
        ("bad", date(2024, 1, 8), 75, 10, True),
        ("good", date(2024, 1, 1), 90, None, False),
        ("good", date(2024, 1, 8), 25, 90, False),
    ]
