"""Checks on downloaded files before they are processed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, struct

from indexframe.operators.large_groups import with_group_totals
from indexframe.operators.series import keep_max_per_key
from indexframe.storage import stage

_CLAIMED_RANGE_COLS = ("claimed_first_month", "claimed_last_month")


def find_duplicate_downloads(workbooks: DataFrame) -> DataFrame:
    """Map each non-empty file to the earliest download with identical content.

    Files are compared by SHA-256 hash, so their content is read once and never shuffled.
    """
    fingerprints = stage(
        workbooks.filter("length(content) > 0").selectExpr(
            "workbook_id",
            "fetched_at",
            "unhex(sha2(content, 256)) AS digest",
            "CAST(length(content) AS bigint) AS byte_count",
        )
    )
    return with_group_totals(
        fingerprints,
        ["digest"],
        "workbook_id",
        original=(F.min(struct("fetched_at", "workbook_id")), F.min),
        file_count=(count("*"), F.sum),
    ).selectExpr(
        "workbook_id",
        "original.workbook_id AS original_id",
        "workbook_id <> original.workbook_id AS is_copy",
        "file_count",
        "byte_count",
    )


def check_month_ranges(intake: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compare each workbook's actual month range with the latest range declared in its metadata.

    Takes the outputs of ``build_intake_report`` and ``parse_metadata``.
    """
    claimed_ranges = keep_max_per_key(
        catalogue.withColumn("has_claim", isnotnull("claimed_first_month")),
        ["workbook_id"],
        ["has_claim", "received_at", *reversed(_CLAIMED_RANGE_COLS)],
        _CLAIMED_RANGE_COLS,
    )
    return intake.join(claimed_ranges, "workbook_id", "full").selectExpr(
        "workbook_id",
        *_CLAIMED_RANGE_COLS,
        "first_month",
        "last_month",
        """CASE WHEN status IS NULL THEN 'no_file'
                WHEN first_month IS NULL THEN 'no_months'
                WHEN claimed_first_month IS NULL THEN 'no_claim'
                WHEN claimed_first_month = first_month AND claimed_last_month = last_month
                    THEN 'agrees'
                ELSE 'differs' END AS verdict""",
    )
