"""Helpers for running Python on executors over Arrow batches bounded by byte size as well as row count."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from campaignmart.llm.expressions import with_struct_fields
from campaignmart.sources.files import FileSystemClient
from campaignmart.sources.scratch import get_checkpoint_folder

# Target slice size for processing texts. An oversized text is never split; it becomes the last item of its slice.
SLICE_BYTES = 1 << 20

# Lower Spark's 64 MiB default, because every task on an executor makes several off-heap copies of each Arrow batch.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20

# One sequence of values per output column.
Columns = Sequence[Sequence]

_PACKAGE = Path(__file__).parents[1]
_contexts_with_package = WeakSet()


def with_computed_columns(
    df: DataFrame,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    text_col: str = "text",
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each slice of the text column."""
    _configure_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    @F.arrow_udf(schema)
    def compute_udf(texts: pa.Array) -> pa.Array:
        batches = (
            _to_record_batch(compute(texts[row_slice]), arrow_schema)
            for row_slice in text_slices(texts)
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return with_struct_fields(
        df, compute_udf(F.col(text_col).cast("string")), arrow_schema.names
    )


def map_batches(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Map each partition's Arrow batches to any number of output batches with the given ``schema``."""
    _configure_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(cols, arrow_schema) for cols in compute(batches)
        ),
        schema,
    )


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Return contiguous slices that each cover about ``limit`` bytes of text."""
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit)


def bounded_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return contiguous slices covering all items. Each exceeds ``limit`` by at most the size of its last item."""
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
        if end > start
    ]


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand item ``i`` into ``counts[i]`` entries, returning each entry's item index and offset within the item."""
    item_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        item_indices,
        np.arange(len(item_indices)) - (np.cumsum(counts) - counts)[item_indices],
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to bytes, treating null as empty. Note that ``split`` and ``lower`` are ASCII-only on bytes."""
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


def to_strings(texts: pa.Array) -> list[str]:
    """Decode texts to strings, treating null as empty. Malformed UTF-8, which Spark allows, becomes U+FFFD."""
    return [text.decode(errors="replace") for text in to_utf8_bytes(texts)]


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _configure_session(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is already configured, and distribute this package to executors."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    _distribute_package(spark)


def _distribute_package(spark: SparkSession) -> None:
    """Make this package importable on executors. Skip if running from an archive, which was submitted with the job."""
    if spark.sparkContext in _contexts_with_package or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE.parent))
    checkpoint_folder = get_checkpoint_folder(spark)
    fs = FileSystemClient(spark, checkpoint_folder)
    path = f"{fs.new_temporary_folder(checkpoint_folder, 'campaignmart-code-')}/campaignmart-{uuid4().hex}.zip"
    fs.create_bytes(path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(fs.qualified(path))
    _contexts_with_package.add(spark.sparkContext)
