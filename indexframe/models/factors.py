"""Principal component analysis (PCA) of price changes across the major groups."""

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from indexframe.conventions import CODE, GROUP_CODES
from indexframe.models.profiles import build_complete_vectors
from indexframe.operators.series import get_current_groups

_FACTORS_SCHEMA = f"""component int, {CODE} string, loading double, variance_share double,
    observation_count bigint"""


def compute_price_factors(readings: DataFrame, num_components: int = 3) -> DataFrame:
    """Return the leading principal components of the groups' monthly changes across all areas.

    Spark aggregates the covariance matrix, so only its 91 distinct entries are shuffled to a single
    task. Each component's sign is chosen so that its largest-magnitude loading is positive. The
    result is empty if the observations do not outnumber the groups or have zero variance.
    """
    num_groups = len(GROUP_CODES)

    def decompose_covariance(entries: pd.DataFrame) -> pd.DataFrame:
        num_observations = entries["observations"].iloc[0]
        if num_observations <= num_groups or not entries["varies"].any():
            return pd.DataFrame()
        covariance = np.zeros((num_groups, num_groups))
        covariance[entries["i"], entries["j"]] = entries["covariance"]
        eigenvalues, eigenvectors = np.linalg.eigh(covariance, UPLO="U")
        rows = []
        for component in range(1, num_components + 1):
            loadings = eigenvectors[:, -component]
            loadings = loadings * np.sign(loadings[np.abs(loadings).round(12).argmax()])
            variance_share = max(eigenvalues[-component], 0) / covariance.trace()
            rows += [
                (component, *pair, variance_share, num_observations)
                for pair in zip(GROUP_CODES, loadings)
            ]
        return pd.DataFrame(rows)

    changes = get_current_groups(readings, GROUP_CODES, "pct_change")
    index_pairs_sql = ", ".join(
        map(str, combinations_with_replacement(range(num_groups), 2))
    )
    return (
        build_complete_vectors(
            changes, ["area_id", "date_month"], CODE, "pct_change", num_groups
        )
        .selectExpr("vector", f"inline(array({index_pairs_sql})) AS (i, j)")
        .groupBy("i", "j")
        .agg(
            expr("covar_pop(vector[i], vector[j]) AS covariance"),
            expr("min(vector[i]) < max(vector[i]) AS varies"),
            expr("count(*) AS observations"),
        )
        .groupBy("observations")
        .applyInPandas(decompose_covariance, _FACTORS_SCHEMA)
    )
