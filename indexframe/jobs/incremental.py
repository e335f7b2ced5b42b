"""Incrementally publish the workbooks that arrived since the last run."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from indexframe.conventions import STANDARD_WORKBOOK, WorkbookLayout
from indexframe.operators.intake import (
    inspect_workbooks,
    workbook_readings,
    get_workbook_statuses,
)
from indexframe.operators.long_tables import long_divisions, long_groups
from indexframe.sinks.commit_log import CommitLog
from indexframe.sinks.files import write_parquet
from indexframe.storage import cached, stage

_MEASURES_SCHEMA = "date_month date, cpi_index double, pct_change double"
_SERIES_SCHEMA = "workbook_id bigint, position int, code_good_service string, name_good_service string"
TABLE_SCHEMAS = {
    "long_groups": f"{_SERIES_SCHEMA}, short_name_good_service string, {_MEASURES_SCHEMA}",
    "long_divisions": f"{_SERIES_SCHEMA}, {_MEASURES_SCHEMA}",
    "ledger": """workbook_id bigint, run_no int, status string, group_rows bigint,
        division_rows bigint""",
}


class IncrementalPublisher:
    """Appends to two long tables on each run and tracks processed workbooks in a ledger.

    A run writes to new folders for all three tables, then commits them atomically. If it fails
    before the commit, none of its output is visible and the retry reuses the same run number.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        layout: WorkbookLayout = STANDARD_WORKBOOK,
    ):
        self._spark = spark
        self._output = output
        self._layout = layout
        self._log = CommitLog(spark, f"{output}/commits")

    def read(self, table_name: str) -> DataFrame:
        """Return ``long_groups``, ``long_divisions`` or ``ledger`` as of the last committed run."""
        folders = self._log.latest()[1].get("folders", [])
        paths = [f"{self._output}/{table_name}/{folder}" for folder in folders]
        return self._spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(*paths)

    def finished_runs(self) -> int:
        """Return the number of committed runs."""
        return self._log.latest()[0]

    def run(self, workbooks: DataFrame, group_labels: DataFrame) -> int:
        """Process workbooks not yet in the ledger, recording rejects too; return the run number."""
        last_run_no, state = self._log.latest()
        run_no = last_run_no + 1
        folders = state.get("folders", [])
        new_workbooks = self._unseen(workbooks) if folders else workbooks
        if new_workbooks is not None:
            folders.append(self._write_run(new_workbooks, group_labels, run_no))
        self._log.commit(run_no, {"folders": folders})
        return run_no

    def _unseen(self, workbooks: DataFrame) -> DataFrame | None:
        """Return the workbooks that are not in the ledger, or ``None`` if there are none.

        The anti join uses only ids, so the content of processed files is never shuffled.
        Filtering on the range of new ids also lets a Parquet scan skip most old files.
        """
        ledger = self.read("ledger")
        new_ids = stage(
            workbooks.select("workbook_id").join(ledger, "workbook_id", "anti")
        )
        min_id, max_id = new_ids.agg(F.min("workbook_id"), F.max("workbook_id")).first()
        if min_id is None:
            return None
        in_range = workbooks.filter(col("workbook_id").between(min_id, max_id))
        return in_range.join(new_ids, "workbook_id", "semi")

    def _write_run(
        self, workbooks: DataFrame, group_labels: DataFrame, run_no: int
    ) -> str:
        folder = f"run-{run_no}-{uuid.uuid4().hex}"

        def write_table(df: DataFrame, table_name: str) -> DataFrame:
            written = write_parquet(df, f"{self._output}/{table_name}/{folder}")
            return written.select("workbook_id", lit(table_name).alias("table_name"))

        with cached(inspect_workbooks(workbooks, self._layout)) as inspected:
            readings = workbook_readings(inspected)
            groups = write_table(long_groups(readings, group_labels), "long_groups")
            divisions = write_table(long_divisions(inspected), "long_divisions")
            row_counts = (
                groups.unionByName(divisions)
                .groupBy("workbook_id")
                .agg(
                    expr("count_if(table_name = 'long_groups') AS group_rows"),
                    expr("count_if(table_name = 'long_divisions') AS division_rows"),
                )
            )
            statuses = get_workbook_statuses(inspected).select(
                "workbook_id", lit(run_no).alias("run_no"), "status"
            )
            write_table(
                statuses.join(row_counts, "workbook_id", "left").fillna(0), "ledger"
            )
        return folder
