"""Read XLSX workbooks and decode them in parallel on the executors."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, col, explode, expr, lit, map_keys, when
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from indexframe.sources.folders import read_folder
from indexframe.sources.tables import SCHEMAS, repartition_small_scan
from indexframe.sources.xlsx import SheetRow, read_sheets

_ROW_TYPE = pa.struct(
    {
        "cells": pa.map_(pa.int32(), pa.string()),
        "number_cols": pa.list_(pa.int32()),
        "is_repeat": pa.bool_(),
    }
)
_DECODED_SCHEMA = pa.schema(
    {
        "chunk": pa.int32(),
        "grids": pa.map_(pa.string(), pa.map_(pa.int32(), _ROW_TYPE)),
        "decode_error": pa.string(),
    }
)

# Approximate size of a sheet's cell data per chunk.
CHUNK_BYTES = 16 << 20
_BYTES_PER_CELL = 16

# Flush the output batch after this many compressed input bytes to bound task memory.
_BYTES_PER_BATCH = 1 << 18


class FrozenPanes(NamedTuple):
    """The rows and column to repeat in every chunk of a sheet, and whether to include its body."""

    frozen_rows: tuple[int, ...] = ()
    frozen_col: int | None = None
    with_body: bool = True


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Read the workbooks at ``path`` into the ``workbook_files`` schema.

    A path ending in ``.parquet`` is read as a table with that schema. Any other path is treated
    as a single XLSX file or a folder of them.
    """
    if path.rstrip("/").endswith(".parquet"):
        return repartition_small_scan(
            spark.read.schema(SCHEMAS["workbook_files"]).parquet(path)
        )
    return repartition_small_scan(as_workbooks(read_folder(spark, path, "xlsx")))


def as_workbooks(files_df: DataFrame) -> DataFrame:
    """Convert raw file rows to the ``workbook_files`` schema.

    The ID is a hash of the file's relative path and modification time. It is stable across runs,
    while a new download under the same name gets a new ID.
    """
    return files_df.selectExpr(
        "shiftrightunsigned(xxhash64(file_name, modified_at), 1) AS workbook_id",
        "area_id",
        "file_name",
        "modified_at AS fetched_at",
        "content",
    )


def decode_workbooks(
    workbooks_df: DataFrame,
    sheets: Sequence[str] | Mapping[str, FrozenPanes],
    keep_content: bool = False,
) -> DataFrame:
    """Decode each workbook's ``content`` into the cells of the given sheets, without a shuffle.

    ``grids[sheet][row_idx].cells[col_idx]`` holds a cell's text; numbers are formatted to
    round-trip exactly. Every workbook has a row with ``chunk`` 0, and large sheets span additional
    rows. Sheet rows included in a chunk only because of ``FrozenPanes`` are flagged ``is_repeat``.
    An unreadable file gets null ``grids`` and a ``decode_error`` instead of failing the job.
    """
    panes = (
        sheets if isinstance(sheets, Mapping) else dict.fromkeys(sheets, FrozenPanes())
    )
    passthrough_df = workbooks_df if keep_content else workbooks_df.drop("content")
    decode = partial(_decode_batches, panes, passthrough_df.columns, CHUNK_BYTES)
    return workbooks_df.mapInArrow(
        decode,
        StructType([*passthrough_df.schema, *from_arrow_schema(_DECODED_SCHEMA)]),
    )


def explode_workbook_cells(decoded_df: DataFrame) -> DataFrame:
    """Flatten decoded workbooks into one row per cell, with either a text or a numeric value."""
    is_numeric = expr("array_contains(line.number_cols, col_idx)")
    return (
        decoded_df.select("workbook_id", explode("grids").alias("sheet", "grid"))
        .select("workbook_id", "sheet", explode("grid").alias("row_idx", "line"))
        .select("*", explode("line.cells").alias("col_idx", "text"))
        .select(
            "workbook_id",
            "sheet",
            "row_idx",
            "col_idx",
            when(~is_numeric, col("text")).alias("cell_text"),
            when(is_numeric, col("text").cast("double")).alias("cell_number"),
        )
    )


def find_decoding_errors(
    decoded_df: DataFrame, sheet_names: Sequence[str]
) -> DataFrame:
    """Return the files that are unreadable or missing any of the given sheets."""
    missing_sheets = array_except(lit(list(sheet_names)), map_keys("grids"))
    first_chunks_df = decoded_df.where("chunk = 0")
    return first_chunks_df.select(
        "workbook_id",
        "file_name",
        expr("IF(grids IS NULL, 'unreadable', 'missing_sheet') AS problem"),
        missing_sheets.alias("absent_sheets"),
        "decode_error",
    ).where("problem = 'unreadable' OR size(absent_sheets) > 0")


def _decode_batches(
    panes: Mapping[str, FrozenPanes],
    kept: list[str],
    chunk_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def build_output_batch(batch: pa.RecordBatch, chunks: list[dict]) -> pa.RecordBatch:
        passthrough = batch.select(kept).take([chunk["file"] for chunk in chunks])
        decoded = pa.RecordBatch.from_pylist(chunks, _DECODED_SCHEMA)
        return pa.record_batch(
            passthrough.columns + decoded.columns, kept + _DECODED_SCHEMA.names
        )

    for batch in batches:
        pending_chunks, pending_bytes = [], 0
        for file_idx, content in enumerate(batch["content"]):
            data = content.as_py() or b""
            for chunk in _decode_file(data, panes, chunk_bytes):
                pending_chunks.append({"file": file_idx, **chunk})
                pending_bytes += len(data)
                if pending_bytes >= _BYTES_PER_BATCH:
                    yield build_output_batch(batch, pending_chunks)
                    pending_chunks, pending_bytes = [], 0
        if pending_chunks:
            yield build_output_batch(batch, pending_chunks)


def _decode_file(
    data: bytes, panes: Mapping[str, FrozenPanes], chunk_bytes: int
) -> Iterator[dict]:
    """Decode one file into chunks, catching errors broadly so a corrupt file cannot fail the job."""
    try:
        sheets = read_sheets(data, panes)
    except MemoryError:
        raise
    except Exception as error:
        yield {"chunk": 0, "decode_error": repr(error)}
        return
    sheet_chunks = {
        name: _split_into_chunks(sheets[name], chunk_bytes)
        for name in sheets
        if panes[name].with_body
    }
    for chunk_idx in range(max(map(len, sheet_chunks.values()), default=1)):
        chunk_rows = {
            name: chunks[chunk_idx]
            for name, chunks in sheet_chunks.items()
            if chunk_idx < len(chunks)
        }
        grids = {
            name: _with_frozen_panes(
                chunk_rows.get(name, {}), sheets[name], panes[name]
            )
            for name in sheets
        }
        yield {"chunk": chunk_idx, "grids": grids}


def _split_into_chunks(
    rows: dict[int, SheetRow], chunk_bytes: int
) -> list[dict[int, SheetRow]]:
    chunks, current_bytes = [{}], 0
    for row_idx, row in rows.items():
        if current_bytes >= chunk_bytes:
            chunks.append({})
            current_bytes = 0
        chunks[-1][row_idx] = row
        current_bytes += sum(map(len, row.cells.values())) + _BYTES_PER_CELL * len(
            row.cells
        )
    return chunks


def _with_frozen_panes(
    chunk_rows: dict[int, SheetRow], sheet_rows: dict[int, SheetRow], panes: FrozenPanes
) -> dict:
    grid = {}
    for row_idx, row in sheet_rows.items():
        if row_idx in chunk_rows or row_idx in panes.frozen_rows:
            grid[row_idx] = (*row, row_idx not in chunk_rows)
        elif chunk_rows and panes.frozen_col in row.cells:
            grid[row_idx] = ({panes.frozen_col: row.cells[panes.frozen_col]}, [], True)
    return grid
