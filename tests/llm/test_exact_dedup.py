from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from feedlake.llm.exact_dedup import drop_duplicates, mark_duplicates
from feedlake.llm.queries import exact_duplicates
from feedlake.llm.statements import EXACT_DUPLICATES_SQL
from tests.llm.samples import (
    ASCII_LOWERCASE_MAP,
    to_multiset,
    documents,
    make_edge_case_rows,
    run_duckdb_query,
)
from tests.support import assert_same_rows, values

ROWS = [
    *make_edge_case_rows(),
    (1, "Über All"),
    (2, "Über all"),
    (3, "über all"),
    (None, "least"),
    (4, "GREATEST"),
]
ROWS += [(None, "only without ids")] * 2 + [(n, "a hot text") for n in range(10, 400)]


def test_exact_duplicates_matches_reference_sql(spark, corpus_dir, capsys):
    result_df = exact_duplicates(spark, corpus_dir)
    assert_same_rows(result_df, run_duckdb_query(EXACT_DUPLICATES_SQL, corpus_dir))
    result_df.explain()
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "keep, ignore_case, options",
    [
        ("smallest", False, {}),
        ("largest", True, {"max_broadcast_keys": 0}),
        ("smallest", True, {"content_hash": lambda text: length(text) % 2}),
    ],
    ids=["plain", "shuffled", "colliding"],
)
def test_mark_duplicates_keeps_one_row_per_text(
    spark, salted, keep, ignore_case, options
):
    ids_by_text, expected = defaultdict(list), []
    for doc_id, text in ROWS:
        ids_by_text[
            (text or "").translate(ASCII_LOWERCASE_MAP if ignore_case else {})
        ].append(doc_id)
    for ids in ids_by_text.values():
        keep_id = (min if keep == "smallest" else max)(set(ids) - {None}, default=None)
        expected += [
            (doc_id, keep_id, len(ids), i == ids.index(keep_id), "hash")
            for i, doc_id in enumerate(ids)
        ]
    marked_df = mark_duplicates(documents(spark, ROWS), keep, ignore_case, **options)
    assert to_multiset(
        marked_df.select("doc_id", "keep_id", "group_size", "kept", "hash")
    ) == to_multiset(expected)


def test_drop_duplicates_preserves_input_columns(spark):
    docs_df = documents(
        spark, [(2, "Same"), (1, "SAME"), (3, None), (4, ""), (5, "other")]
    )
    deduped_df = drop_duplicates(docs_df, ignore_case=True)
    assert deduped_df.dtypes == docs_df.dtypes
    assert values(deduped_df, "doc_id", "text", "KEPT") == [
        (1, "SAME", "KEPT"),
        (3, None, "KEPT"),
        (5, "other", "KEPT"),
    ]
    assert drop_duplicates(docs_df.limit(0)).count() == 0
