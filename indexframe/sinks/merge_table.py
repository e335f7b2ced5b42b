"""Upserts on plain Parquet, which has no native MERGE support."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from indexframe.operators.series import keep_max_per_key
from indexframe.sinks.commit_log import CommitLog
from indexframe.storage import SharedPath

Resolver = Callable[[DataFrame], DataFrame]


def make_max_resolver(key_cols: Sequence[str], order_cols: Sequence[str]) -> Resolver:
    """Return a resolver that deduplicates on ``key_cols``, keeping the max row by ``order_cols``.

    With this resolver, merges are idempotent and independent of batch order.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in key_cols]
        return keep_max_per_key(df, key_cols, order_cols, value_cols)

    return deduplicate


class MergeTable:
    """A merge-on-read table with atomic batch upserts.

    ``resolver`` reduces rows to those to keep, and must give the same result whether applied to
    all rows at once or incrementally. A merge writes only its resolved batch as a new layer, and
    reads resolve across layers. When ``max_layers`` is exceeded, the newest layers are compacted
    into one, along with each preceding layer no larger than their combined size. Each row is thus
    rewritten only O(log n) times. New files become visible on commit; until then readers see the
    previous snapshot, even if the job is interrupted. Old layers are retained for active readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        resolver: Resolver,
        max_layers: int = 16,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._resolve = resolver
        self._max_layers = max_layers
        self._log = CommitLog(spark, f"{path}/commits")

    def read(self) -> DataFrame:
        """Return the latest committed snapshot of the table."""
        layers = self._state()[1]["layers"]
        df = self._scan(layers)
        return self._resolve(df).select(*self._schema.names) if len(layers) > 1 else df

    def merged_batches(self) -> list[str]:
        """Return the names of merged batches, oldest first. Unnamed batches are omitted."""
        return self._state()[1]["batches"]

    def merge(self, batch_df: DataFrame, batch_name: str | None = None) -> DataFrame:
        """Upsert ``batch_df`` into the table and return the resolved batch as written."""
        version, state = self._state()
        new_layer = self._write_layer(batch_df.select(*self._schema.names))
        layers = [*state["layers"], new_layer]
        if len(layers) > self._max_layers:
            layers = self._fold(layers)
        batch_names = state["batches"] + ([batch_name] if batch_name else [])
        self._log.commit(version + 1, {"layers": layers, "batches": batch_names})
        return self._scan([new_layer])

    def unused_folders(self) -> list[str]:
        """List superseded or orphaned layers that a retention policy can delete between merges."""
        active_folders = {
            layer["folder"].partition("/")[0] for layer in self._state()[1]["layers"]
        }
        folders = SharedPath(self._spark, f"{self._path}/data").children()
        return [
            f"{self._path}/data/{folder}"
            for folder in folders
            if folder not in active_folders
        ]

    def _state(self) -> tuple[int, dict]:
        version, state = self._log.latest()
        if "folders" in state:
            # Backward compatibility: release 0.1 stored disjoint buckets, which can be read as layers.
            buckets = (
                folder.removeprefix("data/") for folder in state["folders"].values()
            )
            state["layers"] = [self._describe(bucket) for bucket in buckets]
        return version, state or {"layers": [], "batches": []}

    def _fold(self, layers: list[dict]) -> list[dict]:
        sizes = [layer["bytes"] for layer in layers]
        start_idx = len(layers) - 2
        while start_idx > 0 and sizes[start_idx - 1] <= sum(sizes[start_idx:]):
            start_idx -= 1
        return [*layers[:start_idx], self._write_layer(self._scan(layers[start_idx:]))]

    def _write_layer(self, df: DataFrame) -> dict:
        folder = uuid.uuid4().hex
        self._resolve(df).select(*self._schema.names).write.parquet(
            f"{self._path}/data/{folder}"
        )
        return self._describe(folder)

    def _describe(self, folder: str) -> dict:
        size_bytes = SharedPath(self._spark, f"{self._path}/data/{folder}").size()
        return {"folder": folder, "bytes": size_bytes}

    def _scan(self, layers: Sequence[dict]) -> DataFrame:
        paths = [f"{self._path}/data/{layer['folder']}" for layer in layers]
        return self._spark.read.schema(self._schema).parquet(*paths)
