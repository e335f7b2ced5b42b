"""Export each workbook's long tables as separate CSV files, for users who need a single release."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from indexframe.conventions import STANDARD_WORKBOOK, WorkbookLayout
from indexframe.operators.intake import (
    inspect_workbooks,
    workbook_readings,
    get_workbook_statuses,
)
from indexframe.operators.long_tables import (
    MEASURES,
    long_divisions,
    long_foods,
    long_groups,
)
from indexframe.sinks.files import write_csv, write_workbook_files
from indexframe.sources.lookups import LOOKUP_COLUMN_MAPPING, LOOKUP_COLUMNS
from indexframe.storage import cached


def export_workbook_csvs(
    workbooks: DataFrame,
    group_labels: DataFrame,
    food_labels: DataFrame,
    output: str,
    layout: WorkbookLayout = STANDARD_WORKBOOK,
) -> DataFrame:
    """Write ``output/<table>/workbook_id=<id>`` for every accepted workbook, and read them back.

    Each file contains only the published columns, in table order. ``output/workbooks`` lists every
    workbook with its status. The result has one row per record, with a common schema for all tables.
    """
    with cached(inspect_workbooks(workbooks, layout)) as inspected:
        readings = workbook_readings(inspected)
        tables = {
            "long_divisions": long_divisions(inspected),
            "long_groups": long_groups(readings, group_labels),
            "long_foods": long_foods(readings, food_labels),
        }
        statuses = write_csv(get_workbook_statuses(inspected), f"{output}/workbooks")
        written_tables = [
            write_workbook_files(
                table, statuses.filter("status = 'ok'"), f"{output}/{name}"
            )
            .withColumnsRenamed(LOOKUP_COLUMN_MAPPING)
            .withColumn("table_name", lit(name))
            for name, table in tables.items()
        ]
    records = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), written_tables
    )
    metadata_cols = ("workbook_id", "table_name", "line_no", "header_line")
    return records.select(*metadata_cols, *LOOKUP_COLUMNS, *MEASURES)
