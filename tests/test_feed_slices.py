"""Check that the parser materializes one slice of a batch at a time. All documents are synthetic."""

import tracemalloc

import pyarrow as pa

from feedlake.plans.producer import produce_feed_messages
from feedlake.sources import feeds
from tests.support import add_input_file, padded_poll, poll, values


def measure_peak_bytes(poll_count: int) -> int:
    *_, body = poll(0, "2024-01-01", *["x" * 2000] * 10)
    batch = pa.record_batch({"poll_id": range(poll_count), "body": [body] * poll_count})
    tracemalloc.start()
    try:
        poll_ids = [
            n
            for parsed in feeds._with_entries([batch])
            for n in parsed["poll_id"].to_pylist()
        ]
        assert poll_ids == list(range(poll_count))
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_parser_peak_memory_does_not_scale_with_batch_size():
    measure_peak_bytes(1)
    assert measure_peak_bytes(1000) < 2 * measure_peak_bytes(100)


def test_producer_sends_new_links_from_every_slice(
    spark, data_dir, output_dir, parsed_slices
):
    add_input_file(
        data_dir,
        "feed_polls",
        [padded_poll(n, f"2024-01-01 00:{n:02d}", "old", str(n)) for n in range(40)],
    )
    sent_df = produce_feed_messages(spark, data_dir, output_dir)
    assert values(sent_df, "poll_id", "position", "link") == [
        (0, 1, "old"),
        *((n, 2, str(n)) for n in range(40)),
    ]
    assert parsed_slices.value == 40
