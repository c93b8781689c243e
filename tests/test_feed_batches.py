"""Check that Python workers receive small Arrow batches regardless of partition size. All documents are synthetic."""

import pytest
from pyspark.accumulators import AddingAccumulatorParam

from feedlake.analytics.estimates import approx_unseen_links
from feedlake.plans.producer import produce_feed_messages, stream_feed_polls
from feedlake.plans.reconciliation import reconcile_ledger
from feedlake.quality.transport_audits import feed_outages, poll_yield
from feedlake.sources import feeds
from tests.support import add_input_file, padded_poll, values

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 2 * 2**20


@pytest.fixture
def poll_count(spark, data_dir) -> int:
    """Write 4 MB of polls per core and return the poll count. Each poll has two links: 'always' and its poll ID."""
    count = 8 * spark.sparkContext.defaultParallelism
    add_input_file(
        data_dir,
        "feed_polls",
        [padded_poll(n, "2024-01-01", "always", str(n)) for n in range(count)],
    )
    return count


@pytest.fixture
def batch_bytes(spark, monkeypatch):
    """Return an accumulator recording the byte size of each batch of feed documents sent to Python workers."""
    sizes = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))
    parse = feeds._with_entries
    detect_feeds = feeds._feeds_in_batch

    def record_size(batch):
        sizes.add([batch.nbytes])
        return batch

    monkeypatch.setattr(
        feeds, "_with_entries", lambda batches: parse(map(record_size, batches))
    )
    monkeypatch.setattr(
        feeds, "_feeds_in_batch", lambda bodies: detect_feeds(record_size(bodies))
    )
    return sizes


def test_reconcile_ledger_uses_small_batches(
    spark, data_dir, output_dir, poll_count, batch_bytes
):
    add_input_file(data_dir, "seen_links", [("always",), ("7",)])
    actual = values(
        reconcile_ledger(spark, data_dir, output_dir),
        "link",
        "status",
        "poll_id",
        "position",
    )
    assert actual == [("7", "resent", 7, 2), ("always", "resent", poll_count - 1, 1)]
    assert max(batch_bytes.value) < SMALL_BATCH_BYTES
    assert spark.conf.get(BATCH_SETTING, None) is None


@pytest.mark.parametrize("job", [produce_feed_messages, stream_feed_polls])
def test_producer_uses_small_batches(
    spark, data_dir, output_dir, poll_count, batch_bytes, job
):
    add_input_file(data_dir, "seen_links", [("always",)])
    assert values(job(spark, data_dir, output_dir), "poll_id") == list(
        range(poll_count)
    )
    assert max(batch_bytes.value) < SMALL_BATCH_BYTES


def test_poll_yield_uses_small_batches(spark, data_dir, poll_count, batch_bytes):
    columns = ("poll_count", "link_count", "idle_polls", "overrun_polls")
    assert values(poll_yield(spark, data_dir), *columns) == [
        (poll_count, poll_count + 1, 0, 0)
    ]
    assert max(batch_bytes.value) < SMALL_BATCH_BYTES


def test_feed_outages_uses_small_batches(spark, data_dir, poll_count, batch_bytes):
    add_input_file(
        data_dir, "feed_polls", [padded_poll(poll_count, "2024-01-02", "<unclosed>")]
    )
    assert values(feed_outages(spark, data_dir), "first_poll_id", "failed_polls") == [
        (poll_count, 1)
    ]
    assert max(batch_bytes.value) < SMALL_BATCH_BYTES


def test_approx_unseen_links_uses_small_batches(
    spark, data_dir, output_dir, poll_count, batch_bytes
):
    actual = values(
        approx_unseen_links(spark, data_dir, output_dir), "link", "entry_count"
    )
    assert dict(actual) == {"always": poll_count} | {
        str(n): 1 for n in range(poll_count)
    }
    assert max(batch_bytes.value) < SMALL_BATCH_BYTES


def test_document_exceeding_batch_limit_is_fully_parsed(spark, data_dir, batch_bytes):
    add_input_file(
        data_dir,
        "feed_polls",
        [padded_poll(0, "2024-01-01", *(f"{n:01000d}" for n in range(3000)))],
    )
    assert values(poll_yield(spark, data_dir), "poll_count", "link_count") == [
        (1, 3000)
    ]
    assert max(batch_bytes.value) > SMALL_BATCH_BYTES
