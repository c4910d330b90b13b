"""Columns computed in Python workers from the texts of a table, with bounded memory and all other columns kept."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from punchcard.llm.words import slices


def add_columns(docs: DataFrame, columns: str, text: str, compute: Callable[..., list[pa.Array]], *inputs) -> DataFrame:
    """Add `columns`, a schema such as "form string", to every row of `docs`.

    `compute` gets the texts of some hundred kilobytes at a time and the values of the column expressions `inputs`
    beside them, all as Arrow arrays, and returns an array for each new column. Rows keep their other
    columns, whatever their names and types; older columns with the new names are replaced.
    """
    added = StructType.fromDDL(columns)
    kept = [c for c in docs.columns if c not in added.names]
    given = 1 + len(inputs)
    schema = StructType([docs.schema[c] for c in kept] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "0")):
            new = compute(*part.columns[:given])
            yield pa.RecordBatch.from_arrays([*part.columns[given:], *new], schema.names)

    # The computed inputs come first, under numbers, so that no name of the table can clash with them.
    rows = docs.select(F.col(text), *inputs, *[F.col(f"`{c}`") for c in kept])
    return rows.toDF(*map(str, range(len(rows.columns)))).mapInArrow(run, schema)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins (and the last ends). Null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def texts_from(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of text_bytes."""
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data))
