"""Read a landing folder as a stream and incrementally maintain a daily table from it."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadlens.operators.frames import union_by_name
from leadlens.session import checkpointed
from leadlens.sources.published import PublishedTable, Transform

Aggregates = Callable[[], Sequence[Column]]

# Today plus the previous two days, for which the feeds still routinely deliver rows.
OPEN_DAYS = 3
ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"


def read_file_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in a folder, using an explicit schema."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch, resuming from the checkpoint in `folder`.

    With a `trigger_interval` such as "10 minutes", the query keeps running. Otherwise it stops once caught up.
    """

    def process_with_aqe(batch: DataFrame, batch_id: int) -> None:
        # Spark disables AQE for stateful streams, but the merges need it to size their joins and output files.
        conf = batch.sparkSession.conf
        original_setting = conf.get(ADAPTIVE_SETTING)
        conf.set(ADAPTIVE_SETTING, True)
        try:
            process_batch(batch, batch_id)
        finally:
            conf.set(ADAPTIVE_SETTING, original_setting)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(process_with_aqe)
        .outputMode("update")
        .option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .start()
    )


@dataclass(frozen=True)
class DailyView:
    """A materialized view of metrics per `business_date`, updated from a stream exactly once in any arrival order.

    Rows returned by `prepare` are grouped by `key` and aggregated with `measures`. `combine` merges partial
    aggregates that share a key, and `prune` drops stored groups that can no longer affect the result. If the
    output is not the groups themselves, `present` derives it for the affected days.

    The latest `open_days` days are event-time windows in Spark's state store, which emits the full updated value
    of each changed group. Older days have been evicted, and Spark drops their rows as late. The raw rows are
    therefore unioned with the aggregate, and those for days it did not emit are aggregated in batch mode and
    merged with the stored groups. With no open days, all rows take the batch path and the query is stateless.

    Each stored day records the id of the last batch merged into it, so replaying that batch after a crash is a no-op.
    """

    folder: str
    prepare: Transform
    key: Sequence[str]
    measures: Aggregates
    combine: Aggregates
    present: Transform | None = None
    prune: Transform | None = None
    open_days: int = OPEN_DAYS

    def figures(self, spark: SparkSession) -> PublishedTable:
        return PublishedTable(
            spark, f"{self.folder}/figures", ["business_date", "batch_id"]
        )

    def groups(self, spark: SparkSession) -> PublishedTable:
        figures = self.figures(spark)
        return (
            PublishedTable(spark, f"{self.folder}/groups", figures.partition_by)
            if self.present
            else figures
        )

    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Build the stream consumed by `apply`: every incoming `row` and every updated `group` of an open day."""
        raw_rows = stream.select("business_date", F.struct("*").alias("row"))
        if not self.open_days:
            return raw_rows
        day_start = F.timestamp_seconds(
            F.unix_date("business_date").cast("bigint") * 86_400
        )
        watermarked = (
            self.prepare(stream)
            .withColumn("day", day_start)
            .withWatermark("day", f"{self.open_days - 1} days")
        )
        updated_groups = self._open_groups(watermarked, F.window("day", "1 day"))
        return union_by_name(
            [
                raw_rows,
                updated_groups.select("business_date", F.struct("*").alias("group")),
            ]
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        date_col = F.col("business_date")
        is_group = F.isnull("row")
        if self.open_days:
            # Every row that advanced the watermark is in a stored group, so the latest stored day is still open.
            latest_day = max(
                self.groups(spark).partition_values("business_date"), default=None
            )
            batch = checkpointed(
                batch.where(is_group | (date_col < F.lit(latest_day).cast("date")))
            )
        is_open_by_day = dict(
            batch.where(date_col.isNotNull())
            .groupBy(date_col)
            .agg(F.bool_or(is_group))
            .collect()
        )
        if is_open_by_day or not self.figures(spark).version():
            late_rows = batch.where(
                date_col.isin(
                    [day for day in is_open_by_day if not is_open_by_day[day]]
                )
            ).select("row.*")
            late_groups = (
                self.prepare(late_rows).groupBy(*self.key).agg(*self.measures())
            )
            updated_groups = (
                batch.where(is_group).select("group.*")
                if self.open_days
                else late_groups.limit(0)
            )
            self._merge(updated_groups, late_groups, sorted(is_open_by_day), batch_id)

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start(self.aggregate(stream), self.apply, self.folder, trigger_interval)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.figures(spark).read().drop("batch_id")

    def _open_groups(self, df: DataFrame, window: Column) -> DataFrame:
        return df.groupBy(window, *self.key).agg(*self.measures()).drop("window")

    def _merge(
        self,
        updated_groups: DataFrame,
        late_groups: DataFrame,
        days: Sequence[date],
        batch_id: int,
    ) -> None:
        """Upsert `updated_groups` into the stored groups and merge in the partial aggregates from `late_groups`."""
        spark = late_groups.sparkSession
        batch_columns = {"batch_id": F.lit(batch_id).cast("bigint")}
        groups = self.groups(spark)
        if str(batch_id) not in groups.partition_values("batch_id", business_date=days):
            stored = groups.read(late_groups.schema, business_date=days)
            join_condition = [
                stored[name].eqNullSafe(updated_groups[name]) for name in self.key
            ]
            partials = union_by_name(
                [
                    updated_groups,
                    late_groups,
                    stored.join(updated_groups, join_condition, "left_anti"),
                ]
            )
            merged = (
                partials.groupBy(*self.key)
                .agg(*self.combine())
                .select(late_groups.columns)
            )
            groups.replace(
                (self.prune(merged) if self.prune else merged).withColumns(
                    batch_columns
                ),
                business_date=days,
            )
        if self.present:
            figures = self.present(groups.read(business_date=days))
            self.figures(spark).replace(
                figures.withColumns(batch_columns), business_date=days
            )
