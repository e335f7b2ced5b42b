"""Column names, codes, sheet layouts and report layouts that all jobs share."""

from dataclasses import dataclass

CODE = "code_good_service"
NAME = "name_good_service"

SHEET_KINDS = ("groups", "divisions")

# Keys identifying a series across all releases of an area, and within a single release.
SERIES_KEY = ("area_id", "sheet_kind", CODE)
RELEASE_SERIES_KEY = ("workbook_id", "sheet_kind", CODE)

# Consumption classification codes. Despite its prefix, the overall index is not a child of
# group 09. The combined group overlaps groups 12 and 13.
OVERALL_CODE = "0999"
FOOD_CODE = "01"
TOBACCO_CODE = "02"
TRANSPORT_CODE = "07"
COMBINED_CODE = "12+13"
COMBINED_PARTS = ("12", "13")
GROUP_CODES = tuple(f"{number:02d}" for number in range(1, 14))
CLASS_CODE_LENGTH = 4

# Excluded from reports: 02 is far larger than the others, and the combined group covers 12 and 13.
OMITTED_GROUPS = ("02", "12", "13")


@dataclass(frozen=True)
class SheetLayout:
    """Zero-based row and column positions for a sheet. The sheet name must match exactly."""

    sheet: str
    code_col: int
    name_col: int
    header_row_idx: int
    date_row_idx: int
    data_start_row: int


# The two index sheets of a workbook. Both names have a trailing space.
GROUPS_SHEET = SheetLayout("cpi - by Major Groups ", 0, 2, 5, 5, 6)
DIVISIONS_SHEET = SheetLayout("cpi - data by major division ", 0, 2, 2, 3, 4)


@dataclass(frozen=True)
class WorkbookLayout:
    """Layouts of a workbook's summary and detail sheets, plus any custom month formats."""

    groups: SheetLayout = GROUPS_SHEET
    divisions: SheetLayout = DIVISIONS_SHEET
    month_formats: tuple[str, ...] = ()

    @property
    def by_kind(self) -> dict[str, SheetLayout]:
        return {"groups": self.groups, "divisions": self.divisions}

    @property
    def sheet_names(self) -> tuple[str, str]:
        return self.groups.sheet, self.divisions.sheet


STANDARD_WORKBOOK = WorkbookLayout()


@dataclass(frozen=True)
class ReportSpec:
    """Column order of a wide report: ranked series between pinned first and last columns.

    ``unranked_codes`` lists the codes excluded from ranking: the pinned series and any series to
    omit from the report.
    """

    kind: str
    first_label: str
    last_label: str
    unranked_codes: tuple[str, ...]


# The cost-of-living report and the cost-of-food report.
GROUPS_REPORT = ReportSpec(
    "groups",
    "All items",
    "Miscellaneous",
    (OVERALL_CODE, *OMITTED_GROUPS, COMBINED_CODE),
)
FOODS_REPORT = ReportSpec(
    "foods", "All food and drink", "Other food products", (FOOD_CODE, "0119")
)
