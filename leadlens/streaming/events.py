"""Exactly-once streaming ingestion of stage events."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadlens.functions.times import date_key, local_date
from leadlens.operators.frames import bloom_filter_by_keys
from leadlens.operators.model import deduplicate_events
from leadlens.session import checkpointed
from leadlens.sources.published import PublishedTable
from leadlens.streaming import runner

# Staging buckets for rows awaiting compaction: new events, and corrections that supersede a stored row.
NEW, CORRECTIONS = -1, -2


def _join_earlier_copies(
    events: DataFrame, corrections: DataFrame, how: str
) -> DataFrame:
    correction_keys = corrections.select(
        F.col("event_id").alias("rival_id"), F.col("loaded_utc").alias("rival_utc")
    )
    is_superseded = (F.col("rival_id") == F.col("event_id")) & (
        F.col("rival_utc") < F.col("loaded_utc")
    )
    return events.join(correction_keys, is_superseded, how)


def _drop_superseded(events: DataFrame, corrections: DataFrame) -> DataFrame:
    return _join_earlier_copies(events, corrections, "left_anti")


@dataclass(frozen=True)
class EventLog:
    """An append-only event table, deduplicated to the earliest-loaded copy of each event.

    Stateful deduplication drops rows redelivered within the `memory` interval. The watermark uses processing
    time, so no row is ever dropped as late. The remaining rows are checked against the stored ids, and each
    micro-batch appends only new events and the rare corrections: copies loaded earlier than the stored row,
    which take precedence on read.

    Every `compact_every` batches, staged rows are compacted into `buckets` buckets, assigned round-robin in
    ranges of `ids_per_run` consecutive ids. When ids increase over time, a batch therefore scans the ids of only
    a few buckets. With random ids it scans all of them, although shuffle and write volume stay the same, and a
    single bucket produces the fewest files.

    Each compaction adds a folder to a bucket, which every later batch would have to list and open. Tiered
    compaction therefore merges `fan_in` folders at one `level` into a single folder at the next, so both the
    folder count per bucket and write amplification grow logarithmically with the age of the stream.
    """

    folder: str
    zone: str
    memory: str = "1 hour"
    compact_every: int = 64
    buckets: int = 4096
    ids_per_run: int = 1 << 22
    fan_in: int = 8

    def __post_init__(self) -> None:
        if self.fan_in < 2:
            raise ValueError("a merge takes at least two folders")

    def table(self, spark: SparkSession) -> PublishedTable:
        return PublishedTable(spark, f"{self.folder}/events", ["bucket", "level"])

    def _bucket(self) -> Column:
        return F.pmod(F.expr(f"event_id div {self.ids_per_run:d}"), F.lit(self.buckets))

    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Drop duplicate rows redelivered within the watermark delay."""
        watermarked = stream.withColumn("arrived", F.current_timestamp()).withWatermark(
            "arrived", self.memory
        )
        return watermarked.dropDuplicatesWithinWatermark(
            ["event_id", "loaded_utc"]
        ).drop("arrived")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's new events and corrections. This is idempotent, so replays need no tracking."""
        table = self.table(batch.sparkSession)
        incoming = checkpointed(deduplicate_events(batch))
        stats = incoming.agg(
            F.count("*"),
            F.min("event_id"),
            F.max("event_id"),
            F.collect_set(self._bucket()),
        )
        event_count, min_id, max_id, affected_buckets = stats.first()
        if event_count or not table.version():
            stored = table.read(
                incoming.schema, bucket=[NEW, CORRECTIONS, *affected_buckets]
            )
            candidates = bloom_filter_by_keys(
                stored.where(F.col("event_id").between(min_id, max_id)),
                incoming,
                "event_id",
                event_count,
            )
            earliest_loads = candidates.groupBy("event_id").agg(
                F.min("loaded_utc").alias("held_utc")
            )
            is_new = F.isnull("held_utc")
            day_key = date_key(local_date("created_utc", self.zone))
            table.append(
                incoming.join(earliest_loads, "event_id", "left")
                .where(is_new | (F.col("loaded_utc") < F.col("held_utc")))
                .withColumns(
                    {
                        "date_key": day_key,
                        "bucket": F.when(is_new, NEW)
                        .otherwise(CORRECTIONS)
                        .cast("bigint"),
                    }
                )
                .withColumn("level", F.lit(0))
                .drop("held_utc")
            )
        if (batch_id + 1) % self.compact_every == 0:
            self.compact(batch.sparkSession)

    def compact(self, spark: SparkSession) -> None:
        """Move staged events into their buckets and drop the rows they supersede.

        Within a bucket, only levels containing a superseded row are rewritten, so correcting a recent event does
        not rewrite history. A running stream compacts automatically and must be the table's only writer.
        """
        table = self.table(spark)
        if table.partition_values("bucket", bucket=[NEW, CORRECTIONS]):
            corrections = table.read(bucket=[CORRECTIONS])
            buckets_by_level = self._beaten_buckets(table, corrections)
            buckets_by_level[0] = [NEW, CORRECTIONS, *buckets_by_level.get(0, [])]
            # Move corrections last: they mask superseded rows from readers until all of those rows are removed.
            for level in sorted(buckets_by_level, reverse=True):
                partitions = {"bucket": buckets_by_level[level], "level": [level]}
                table.append(
                    _drop_superseded(table.read(**partitions), corrections).withColumn(
                        "bucket", self._bucket()
                    ),
                    **partitions,
                )
        self._merge_folders(table)

    def _beaten_buckets(
        self, table: PublishedTable, corrections: DataFrame
    ) -> dict[int, list[int]]:
        """Map each level to its buckets that contain superseded rows. Only ids and load times are read."""
        stats = corrections.agg(
            F.min("event_id"), F.max("event_id"), F.collect_set(self._bucket())
        )
        min_id, max_id, affected_buckets = stats.first()
        if not affected_buckets:
            return {}
        stored = table.read(bucket=affected_buckets).where(
            F.col("event_id").between(min_id, max_id)
        )
        superseded = _join_earlier_copies(stored, corrections, "left_semi")
        return dict(superseded.groupBy("level").agg(F.collect_set("bucket")).collect())

    def _merge_folders(self, table: PublishedTable) -> None:
        """Run tiered compaction. Each merge commits atomically, so if interrupted, the next run finishes the rest."""
        level = 0
        while level <= max(map(int, table.partition_values("level")), default=-1):
            folder_counts = Counter(
                int(bucket)
                for bucket, _ in table.published_files("bucket", level=[level])
            )
            if buckets_to_merge := [
                bucket
                for bucket in folder_counts
                if folder_counts[bucket] >= self.fan_in
            ]:
                partitions = {"bucket": buckets_to_merge, "level": [level]}
                table.append(
                    table.read(**partitions).withColumn("level", F.lit(level + 1)),
                    **partitions,
                )
            level += 1

    def start(
        self, stage_events: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return runner.start(
            self.aggregate(stage_events), self.apply, self.folder, trigger_interval
        )

    def read(self, spark: SparkSession) -> DataFrame:
        events = self.table(spark).read()
        return _drop_superseded(
            events, events.where(F.col("bucket") == CORRECTIONS)
        ).drop("bucket", "level")
