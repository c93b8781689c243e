"""Compare the flush log with a reference consumer that reads one message at a time. Malformed bodies are synthetic."""

from collections import Counter, defaultdict
from datetime import timedelta

from feedlake.sources.inputs import stream_input
from feedlake.streaming.flushes import LoggingConsumer, stream_queue_flushes
from tests.support import (
    add_input_file,
    read_input_rows,
    message,
    try_parse_json,
    stopped_before_commit,
    utc,
    values,
    while_running,
)


def simulate_flushes(rows: list[tuple]) -> list[tuple]:
    buffers = defaultdict(list)
    batch_counts = Counter()
    log = []
    deadline = None

    def flush(queues: list[str], reason: str, flushed_at) -> None:
        for queue in queues:
            seq_nums = buffers.pop(queue)
            batch_counts[queue] += 1
            log.append(
                (
                    queue,
                    batch_counts[queue],
                    reason,
                    flushed_at,
                    len(seq_nums),
                    seq_nums[0],
                    seq_nums[-1],
                )
            )

    for seq_num, queue, timestamp, body in rows:
        if deadline and timestamp >= deadline:
            flush(list(buffers), "timer", deadline)
        deadline = timestamp.replace(
            minute=timestamp.minute // 15 * 15, second=0, microsecond=0
        ) + timedelta(minutes=15)
        if try_parse_json(body, dict) is not None:
            buffers[queue].append(seq_num)
            if len(buffers[queue]) == 100:
                flush([queue], "full", timestamp)
    flush(list(buffers), "stop", rows[-1][2])
    return sorted(log)


def test_flush_log_is_unaffected_by_batch_boundaries_and_crashes(
    spark, tiny_tables, data_dir, output_dir
):
    rows = [
        tuple(row.values()) for row in read_input_rows(tiny_tables, "queue_messages")
    ]
    rows += [
        (-n, "busy", utc("2024-05-01 23:59") + timedelta(seconds=n // 3), message(1))
        for n in range(1, 420)
    ]
    rows += [
        (-500, "quiet", utc("2024-05-01 23:50"), message(2)),
        (-501, "other", utc("2024-05-02 00:09"), "{"),
    ]
    rows.sort(key=lambda row: (row[2], row[0]))
    for batch, failing_table in [(rows[:-300], "flush_log"), (rows[-300:], "flushes")]:
        add_input_file(data_dir, "queue_messages", batch[::-1])
        with stopped_before_commit(failing_table):
            stream_queue_flushes(spark, data_dir, output_dir)
    for _ in range(2):
        log_df = stream_queue_flushes(spark, data_dir, output_dir)
        assert values(log_df, *log_df.columns) == simulate_flushes(rows)
    assert set(values(log_df, "reason")) == {"full", "timer", "stop"}


def test_timer_flushes_when_all_queues_are_idle(spark, data_dir, output_dir):
    now = [0]
    consumer = LoggingConsumer(spark, output_dir, clock=lambda: now[0])

    def script():
        yield lambda: consumer.area.flush_number == 1
        now[0] = 300
        yield lambda: consumer.log.read().count() == 1

    add_input_file(
        data_dir, "queue_messages", [(1, "queue", utc("2024-04-01 10:10"), message(1))]
    )
    with while_running(script()):
        consumer.run(stream_input(spark, data_dir, "queue_messages"), keep_running=True)
    assert values(consumer.log.read(), "reason", "flushed_at") == [
        ("timer", utc("2024-04-01 10:15"))
    ]
