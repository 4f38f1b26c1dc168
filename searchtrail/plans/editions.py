"""Versioned monthly reports for object stores, which cannot rename or replace a folder atomically.

    <reports>/report_month=2024-09/edition=000000002-0001/*.csv        load 2, attempt 1
    <reports>/report_month=2024-09/_published/edition=000000002-0001   empty commit marker

Each report version (`edition`) is written to a new path and is immutable. Creating its marker publishes it.
Readers use the highest marker, so they never see a partially written version. With a zero-rename committer,
such as S3A's, no files are moved.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from searchtrail.functions.text import nullify_empty_strings
from searchtrail.functions.times import month_key
from searchtrail.labels import with_report_month
from searchtrail.plans.exports import ExportRun, IncrementalExport
from searchtrail.plans.marks import ControlTable
from searchtrail.plans.report import monthly_report, report_folder
from searchtrail.session import run_concurrently
from searchtrail.sources import folders, schemas
from searchtrail.sources.csv_files import CSV, read_csv
from searchtrail.sources.tables import LookupTables
from searchtrail.sources.writers import write_new

_KEY_METRICS = ("Most_Search", "TotalSearch", "Number_Active_Date")
_CORRECTIONS_SCHEMA = """
    load_no int, report_month string, userid string, correction string, old_Most_Search string, Most_Search string,
    old_TotalSearch bigint, TotalSearch bigint, old_Number_Active_Date bigint, Number_Active_Date bigint"""


@dataclass(frozen=True)
class ReportVersions:
    spark: SparkSession
    path: str

    def republish(
        self, events: DataFrame, lookups: LookupTables, control_table: ControlTable
    ) -> ExportRun:
        """Publish the months with searches ingested since the watermark, then advance the watermark.

        A failed run leaves the watermark unchanged, so a retry publishes the same months with the same load number.
        """

        def publish_changed_months(counts_df: DataFrame, load_no: int) -> int:
            counts = counts_df.collect()
            months = {count.report_month for count in counts}
            run_concurrently(
                self.spark,
                *(
                    partial(self.publish, events, lookups, month, load_no)
                    for month in months
                ),
            )
            return sum(count.rows for count in counts)

        return export_by_month(control_table, publish_changed_months).run(events)

    def publish(
        self, events: DataFrame, lookups: LookupTables, month: str, load_no: int
    ) -> None:
        version_name = self.write(events, lookups, month, load_no)
        folders.create(
            self.spark, f"{report_folder(self.path, month)}/_published/{version_name}"
        )

    def write(
        self, events: DataFrame, lookups: LookupTables, month: str, load_no: int
    ) -> str:
        """Write the month's report as an unpublished version and return its folder name."""
        folder = report_folder(self.path, month)
        load_prefix = f"edition={load_no:09d}"
        attempt = 1 + sum(
            name.startswith(load_prefix) for name in folders.names(self.spark, folder)
        )
        searches = with_report_month(nullify_empty_strings(events)).filter(
            col("report_month") == month
        )
        snapshots = LookupTables(
            *(
                nullify_empty_strings(df.filter(col("snapshot_month") == month))
                for df in lookups
            )
        )
        version_name = f"{load_prefix}-{attempt:04d}"
        write_new(
            monthly_report(searches, snapshots).drop("report_month"),
            f"{folder}/{version_name}",
            file_format=CSV,
        )
        return version_name

    def published(self, month: str) -> dict[int, str]:
        """Return the paths of the month's published versions, keyed by load number, oldest first."""
        folder = report_folder(self.path, month)
        markers = folders.partitions(self.spark, f"{folder}/_published", "edition")
        return {
            int(version.partition("-")[0]): f"{folder}/{name}"
            for version, name in markers.items()
        }

    def read(self, month: str) -> DataFrame:
        """Read the latest published version of the month's report."""
        if not (versions := self.published(month)):
            raise FileNotFoundError(f"no report for {month} has been published")
        return read_csv(self.spark, versions[max(versions)], schemas.REPORT_SCHEMA)

    def corrections(self) -> DataFrame:
        """Return the users `added` or `changed` between consecutive versions of each month's report."""
        diffs = [
            self._compare(old_folder, new_folder).select(lit(load_no), lit(month), "*")
            for month in folders.partitions(self.spark, self.path, "report_month")
            for (_, old_folder), (load_no, new_folder) in pairwise(
                self.published(month).items()
            )
        ]
        return reduce(
            DataFrame.union,
            diffs,
            self.spark.createDataFrame([], _CORRECTIONS_SCHEMA).limit(0),
        )

    def _compare(self, old_folder: str, new_folder: str) -> DataFrame:
        # A user normally has one row, but duplicate join keys in the lookup tables can produce several.
        user_rows = sort_array(collect_list(struct(*schemas.REPORT_COLUMNS)))
        # `userid` is never null. Filtering both sides gives a version the same plan on the new side of this
        # comparison and the old side of the next, so Spark reads and shuffles it only once.
        has_user = isnotnull("userid")
        old_df, new_df = (
            read_csv(self.spark, folder, schemas.REPORT_SCHEMA)
            .filter(has_user)
            .groupBy("userid")
            .agg(user_rows.alias(name))
            for folder, name in ((old_folder, "old"), (new_folder, "new"))
        )
        changed_df = new_df.join(old_df, "userid", "left").filter(
            ~col("new").eqNullSafe(col("old"))
        )
        metric_columns = (
            col(side)[0][name] for name in _KEY_METRICS for side in ("old", "new")
        )
        return changed_df.select(
            "userid", when(isnull("old"), "added").otherwise("changed"), *metric_columns
        )


def export_by_month(
    control_table: ControlTable, sink: Callable[[DataFrame, int], int]
) -> IncrementalExport:
    """Build an export that passes `sink` the `rows` count per `report_month` and ingest date since the watermark."""
    month = month_key("createdat").alias("report_month")
    return IncrementalExport(
        control_table, sink, cursor="cassandra_timestamp", count_by=month
    )
