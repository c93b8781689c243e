import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from feedlake.llm.statements import JACCARD_GROUPS_SQL
from tests.llm.samples import run_duckdb_query
from tests.support import collect_records, values


def test_pipeline_deduplicates_filters_by_language_and_packs_all_tokens(
    spark, corpus, tmp_path, byte_ids
):
    rows = [row for row in corpus if row["lang"]]
    base_doc = max(rows, key=lambda row: len(set(row["text"].split())))
    # Synthetic cases: an exact duplicate, a near duplicate, and texts with no detectable language.
    injected_texts = [
        base_doc["text"],
        base_doc["text"] + " and one more line",
        "12 + 30 = 42",
        None,
    ]
    rows += [
        base_doc | {"doc_id": 10**6 + i, "text": text}
        for i, text in enumerate(injected_texts)
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")

    component_ids = {
        row["component_id"]
        for row in collect_records(run_duckdb_query(JACCARD_GROUPS_SQL, str(tmp_path)))
    }
    expected_docs = [
        row
        for row in rows
        if row["doc_id"] in component_ids and any(map(str.isalpha, row["text"] or ""))
    ]
    token_counts_df = (
        corpus_pipeline.run(spark, str(tmp_path))
        .groupBy("doc_id")
        .sum("length")
        .toDF("doc_id", "tokens")
    )
    assert values(token_counts_df, "doc_id", "tokens") == [
        (row["doc_id"], len(byte_ids(row["text"])) + 1) for row in expected_docs
    ]
    assert all(row["doc_id"] < 10**6 for row in expected_docs)
