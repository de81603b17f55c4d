"""Helpers shared by the corpus operators: scratch tables and text columns."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

from sparkworks.session import scratch_dir


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared checkpoint folder and read it back.

    Later steps then start from stored rows: a lost executor costs a re-read, not
    a recomputation, and steps that use the rows twice compute them once.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text of an Arrow column; null counts as empty."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


_held: dict[str, Any] = {}


def held(name: str, build: Callable[[], Any] = lambda: None) -> Any:
    """The large helper called ``name``, kept by this process between tasks.

    Python workers outlive a stage. Asking for another helper, or for none under a name
    of its own, frees the one held before, so that a later stage has its memory.
    """
    if name not in _held:
        _held.clear()
        _held[name] = build()
    return _held[name]
