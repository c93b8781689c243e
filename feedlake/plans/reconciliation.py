"""Reconciles the link ledger with the rest of the ingestion pipeline and repairs discrepancies where possible."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, get, lit, try_variant_get, when

from feedlake.functions.json_text import VARIANT_SETTINGS
from feedlake.models.deliveries import with_link
from feedlake.operators.ranking import first_per_group
from feedlake.plans.load_rules import insert_new
from feedlake.plans.producer import Producer
from feedlake.schemas import INPUT_SCHEMAS
from feedlake.session import default_settings, materialize, resolve_output_folder
from feedlake.sources.feeds import extract_feed_entries, materialize_parsed
from feedlake.sources.inputs import read_input, read_staging
from feedlake.sources.landing import messages_of, parse_files
from feedlake.sources.table import Table
from feedlake.streaming.messages import with_message_entry

# Pipeline stages a link can reach, ordered from downstream to upstream.
LINK_STAGES = ("staged", "landed", "queued")


def reconcile_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each link's status, resend missing links, and add untracked links to the ledger.

    A ledger link missing from every stage is 'resent' with its latest entry if a poll still lists it; otherwise it is
    'lost' and written to ``lost_links``. Links are resent at most once per folder and never removed from the ledger.
    """
    folder = resolve_output_folder(spark, output_dir)
    producer = Producer(spark, folder, read_input(spark, data_dir, "seen_links"))
    links = locate_links(spark, data_dir)
    missing = materialize(links.filter("place IS NULL").select("link"))
    polled = extract_feed_entries(spark, data_dir).join(missing, "link", "left_semi")
    latest = materialize_parsed(
        first_per_group(
            polled, ["link"], [desc("polled_at"), desc("poll_id"), "position"]
        )
    )

    producer.resend(latest)
    insert_new(producer.ledger, links.filter("NOT in_ledger"))
    Table(spark, f"{folder}/lost_links", INPUT_SCHEMAS["seen_links"]).replace(
        missing.join(latest, "link", "left_anti")
    )
    status = coalesce(
        "place", when(col("poll_id").isNotNull(), "resent").otherwise("lost")
    ).alias("status")
    return links.join(latest, "link", "left").select(
        "link", "in_ledger", status, "poll_id", "position", "title"
    )


def locate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-null ``link`` with an ``in_ledger`` flag and the furthest stage it reached (``place``), if any.

    Uses a single aggregation over links without payloads. Map-side aggregation deduplicates them before the shuffle.
    """
    landed = messages_of(parse_files(read_input(spark, data_dir, "landing_files")))
    link_sources = [
        with_link(read_staging(spark, data_dir)),
        landed.select(
            try_variant_get("message", "$.rss_entry.link", "string").alias("link")
        ),
        with_message_entry(read_input(spark, data_dir, "queue_messages")),
        read_input(spark, data_dir, "seen_links"),
    ]
    tagged = reduce(
        DataFrame.union,
        (df.select("link", lit(i).alias("n")) for i, df in enumerate(link_sources)),
    )
    in_ledger = F.max("n") == len(LINK_STAGES)
    stage = get(lit(list(LINK_STAGES)), F.min("n"))
    links = (
        tagged.filter("link IS NOT NULL")
        .groupBy("link")
        .agg(in_ledger.alias("in_ledger"), stage.alias("place"))
    )
    with default_settings(spark, VARIANT_SETTINGS):
        return materialize(links)
