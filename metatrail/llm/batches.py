"""Apply Python functions to Arrow batches of text, in slices that limit task memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from metatrail.llm.corpus import text_bytes

# Bytes of text per slice, sized so that intermediate arrays fit in the CPU cache.
SLICE_BYTES = 1 << 17


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about ``target_bytes`` each. Longer texts are not split."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(end_offsets // target_bytes, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*boundaries.tolist(), len(texts)])
    )


def compute_text_metrics(
    metric_fn: Callable[[list[bytes]], Iterable[tuple]], schema_ddl: str
) -> Column:
    """Compute a struct of metrics for each document, with the fields in ``schema_ddl``.

    ``metric_fn`` must return one tuple per UTF-8 encoded text.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def metrics_udf(texts: pa.Array) -> pa.Array:
        chunks = (
            metric_fn(texts[row_slice].to_pylist()) for row_slice in iter_slices(texts)
        )
        arrays = [pa.array(list(chunk), arrow_type) for chunk in chunks]
        return pa.chunked_array(arrays, arrow_type).combine_chunks()

    return metrics_udf(text_bytes())


def add_text_metrics(
    docs: DataFrame,
    metric_fn: Callable[[list[bytes]], Iterable[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Add a column to ``docs`` for each metric in ``schema_ddl``, without a shuffle."""
    metrics = compute_text_metrics(metric_fn, schema_ddl)
    return docs.withColumns(
        {name: metrics[name] for name in StructType.fromDDL(schema_ddl).names}
    )
