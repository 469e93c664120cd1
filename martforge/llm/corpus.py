"""What the corpus operators share: the tables, words, and free column names."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of anything but space, tab, line feed, vertical tab, form
#: feed and carriage return: what ``bytes.split()`` gives on UTF-8 text.
WORD = r"[^\x20\x09-\x0D]+"
#: Bytes of text that a task turns into Python objects at once.
AT_ONCE = 1 << 22


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def word_count(text: str | Column) -> Column:
    """Number of words; a null text has none."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def free_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def text_slices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The rows in slices of about ``AT_ONCE`` bytes of the text in ``column``."""
    for b in batches:
        sizes = pc.fill_null(pc.binary_length(b.column(column)), 0).to_numpy()
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // AT_ONCE)) + 1
        for start, stop in zip([0, *cuts], [*cuts, b.num_rows], strict=True):
            yield b.slice(start, stop - start)
