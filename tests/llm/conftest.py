from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedlake.llm.corpus import resolve_tokenizer_path
from feedlake.llm.queries import BYTE_BPE_FILE, SENTENCE_PIECE_MODEL_FILE
from tests.llm.samples import EDGE_CASE_TEXTS


@pytest.fixture
def salted(monkeypatch) -> None:
    """Force salted shuffle joins on small inputs by disabling key broadcasts and lowering the hot-key threshold."""
    monkeypatch.setattr("feedlake.llm.corpus.MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr("feedlake.operators.joins.ROWS_PER_SALT", 3)


@pytest.fixture(scope="session")
def corpus(tiny_tables) -> list[dict]:
    """Return the sample and edge-case documents in ascending doc_id order."""
    edge_case_docs = [
        {
            "doc_id": 10**6 + 7 * i,
            "text": text,
            "lang": None,
            "source": None,
            "n_chars": None,
        }
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return (
        pq.read_table(Path(tiny_tables, "documents.parquet"))
        .sort_by("doc_id")
        .to_pylist()
        + edge_case_docs
    )


@pytest.fixture(scope="session")
def corpus_dir(corpus, tmp_path_factory) -> str:
    table_dir = tmp_path_factory.mktemp("corpus") / "documents.parquet"
    table_dir.mkdir()
    table = pa.Table.from_pylist(corpus)
    for part in range(2):
        pq.write_table(
            table.take(list(range(part, len(table), 2))),
            table_dir / f"part-{part}.parquet",
        )
    return str(table_dir.parent)


@pytest.fixture(scope="session")
def byte_bpe_path() -> str:
    return resolve_tokenizer_path(BYTE_BPE_FILE)


@pytest.fixture(scope="session")
def byte_ids(byte_bpe_path):
    """Return a reference encoder that maps a full text to token IDs using the tokenizers library."""
    tokenizer = Tokenizer.from_file(byte_bpe_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def piece_model_path() -> str:
    return resolve_tokenizer_path(SENTENCE_PIECE_MODEL_FILE)


@pytest.fixture(scope="session")
def pieces(piece_model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=piece_model_path)
