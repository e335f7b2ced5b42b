"""Nearest-neighbour search for areas with similar monthly inflation."""

from datetime import date

from pyspark.sql import DataFrame

from indexframe.models.profiles import build_complete_vectors, get_overall_values
from indexframe.operators.neighbours import find_nearest_neighbours


def find_similar_areas(
    readings: DataFrame, year: int, count: int = 5, search_factor: float = 0.5
) -> DataFrame:
    """Find each area's nearest neighbours by its twelve overall monthly changes in ``year``.

    Areas with a missing month are excluded. A ``search_factor`` of 1 makes the search exact.
    """
    months = [date(year, month, 1) for month in range(1, 13)]
    changes = get_overall_values(readings, months, "pct_change")
    profiles = build_complete_vectors(
        changes, ["area_id"], "date_month", "pct_change", len(months)
    )
    neighbours = find_nearest_neighbours(
        profiles.withColumnRenamed("area_id", "id"), count, search_factor
    )
    return neighbours.withColumnsRenamed({"id": "area_id", "rank": "neighbour_rank"})
