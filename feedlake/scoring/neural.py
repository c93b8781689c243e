"""Inference with a pretrained language model, in Arrow batches on the executors.

A model is a directory, on any file system that Spark can read, in the standard transformer export layout:
``model.onnx``, ``tokenizer.json`` and ``config.json``. Executors need the ``onnxruntime`` and ``tokenizers`` packages.
"""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, arrow_udf, substring_index

from feedlake.scoring.classifier import with_predicted_class

MODEL_FILES = ("model.onnx", "tokenizer.json", "config.json")

# The model is broadcast, and every Python worker holds a copy.
MAX_MODEL_BYTES = 900 * 2**20

# Limit the inference batch size and the token window length to bound memory usage.
WINDOWS_PER_BATCH = 16
MAX_WINDOW_TOKENS = 512


class LanguageModel:
    """A model that maps a text to a vector: class scores for a classifier, or an embedding for an encoder."""

    def __init__(self, spark: SparkSession, model_dir: str):
        files_df = spark.read.format("binaryFile").load(
            [f"{model_dir}/{name}" for name in MODEL_FILES]
        )
        if (size := files_df.agg(F.sum("length")).first()[0]) > MAX_MODEL_BYTES:
            raise ValueError(
                f"the model in {model_dir} has {size} bytes; at most {MAX_MODEL_BYTES} can be broadcast"
            )
        contents = dict(
            files_df.select(substring_index("path", "/", -1), "content").collect()
        )
        model_bytes, tokenizer_bytes, config_bytes = (
            bytes(contents[name]) for name in MODEL_FILES
        )
        self.config = json.loads(config_bytes)
        window_tokens = min(
            self.config.get("max_position_embeddings", MAX_WINDOW_TOKENS),
            MAX_WINDOW_TOKENS,
        )
        self._parts = spark.sparkContext.broadcast(
            (model_bytes, tokenizer_bytes, window_tokens)
        )

    def vectors(self, text: Column | str) -> Column:
        """Return the model output for each text as an array of floats. Nulls are treated as empty strings.

        A text that exceeds the token limit is split into windows, whose outputs are averaged, weighted by length.
        """
        model_broadcast = self._parts

        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = _LoadedModel(*model_broadcast.value)
            for texts in batches:
                yield pa.array(
                    model.vectors(texts.fill_null("").to_pylist()),
                    pa.list_(pa.float32()),
                )

        return arrow_udf(predict_batches, "array<float>")(text)


class NeuralClassifier:
    """A language model with a classification head. Class labels come from ``id2label`` in the model config."""

    def __init__(self, model: LanguageModel):
        labels = model.config["id2label"]
        self._model = model
        self._classes = [labels[str(index)] for index in range(len(labels))]

    def classify(self, df: DataFrame, words: Column) -> DataFrame:
        return with_predicted_class(
            df, self._model.vectors(array_join(words, " ")), self._classes
        )


class _LoadedModel:
    """A per-task model instance. Inference is single-threaded because Spark already runs one task per core."""

    def __init__(self, model_bytes: bytes, tokenizer_bytes: bytes, window_tokens: int):
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(
            model_bytes, options, ["CPUExecutionProvider"]
        )
        self._input_names = [
            model_input.name for model_input in self._session.get_inputs()
        ]
        self._tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._text_tokens = window_tokens - self._tokenizer.num_special_tokens_to_add(
            False
        )

    def vectors(self, texts: list[str]) -> list[np.ndarray]:
        """Return one vector per text. Duplicates are computed once; windows are batched by length to reduce padding."""
        distinct = dict.fromkeys(texts)
        windows = sorted(
            ((text, ids) for text in distinct for ids in self._windows(text)),
            key=lambda w: len(w[1]),
        )
        weighted_sums = dict.fromkeys(distinct, 0.0)
        weights = dict.fromkeys(distinct, 0)
        for start in range(0, len(windows), WINDOWS_PER_BATCH):
            batch = windows[start : start + WINDOWS_PER_BATCH]
            for (text, ids), output in zip(
                batch, self._forward([ids for _, ids in batch])
            ):
                weighted_sums[text] += output * max(len(ids), 1)
                weights[text] += max(len(ids), 1)
        return [weighted_sums[text] / weights[text] for text in texts]

    def _windows(self, text: str) -> list[list[int]]:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        encoding.truncate(self._text_tokens)
        with_special_tokens = self._tokenizer.post_process(encoding)
        return [
            window.ids
            for window in (with_special_tokens, *with_special_tokens.overflowing)
        ]

    def _forward(self, windows: list[list[int]]) -> np.ndarray:
        lengths = np.array([len(ids) for ids in windows])[:, None]
        mask = np.arange(max(lengths.max(), 1)) < lengths
        ids = np.zeros(mask.shape, np.int64)
        ids[mask] = np.concatenate(windows)
        inputs = {
            "input_ids": ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(ids),
        }
        output = self._session.run(
            None, {name: inputs[name] for name in self._input_names}
        )[0]
        # An encoder outputs one vector per token; mean-pool them to get the text embedding.
        if output.ndim == 3:
            output = (output * mask[:, :, None]).sum(axis=1) / np.maximum(lengths, 1)
        return output.astype(np.float32)
