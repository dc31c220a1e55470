"""Run Arrow functions over text in Spark tasks, in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shortlist.arrays import release_freed_memory
from shortlist.llm.ragged import chunk_by_size

# Approximate bytes of text per function call. A larger document is passed whole.
SLICE_BYTES = 1 << 20
# Several copies of each batch are held off-heap, so limit a batch to a few slices.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(3 * SLICE_BYTES)}


class WorkerLocal:
    """A value that is lazily built once per Python worker and cached across tasks."""

    def __init__(self, spark: SparkSession, build: Callable[[], Any]):
        self._shared = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self) -> Any:
        """Return the value, building it on first access in this worker."""
        state = self._shared.value
        if "value" not in state:
            state["value"] = cloudpickle.loads(state["build"])()
        return state["value"]

    def release(self) -> None:
        """Unpersist the broadcast on the executors. A rerun task fetches it again."""
        self._shared.unpersist()


def safe_text(column: str | Column = "text") -> Column:
    """Sanitize text for tasks, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit("")).alias("text")


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batches` at row boundaries into slices with about `slice_bytes` of `text`."""
    for batch in batches:
        for row_slice in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), slice_bytes
        ):
            yield batch[row_slice]
    release_freed_memory()


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], ddl: str
) -> DataFrame:
    """Apply `func` to each slice of `df` and return a DataFrame with schema `ddl`."""
    schema = parse_arrow_schema(ddl)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield pa.RecordBatch.from_pydict(func(batch), schema)

    return df.mapInArrow(apply, ddl)


def map_texts(
    func: Callable[[pa.RecordBatch], dict], ddl: str, *extra_cols: Column
) -> Column:
    """Apply `func` to slices of `text` and `extra_cols`, returning a struct with schema `ddl`."""
    schema = parse_arrow_schema(ddl)

    @F.arrow_udf(ddl)
    def apply(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_text_batches(map(pa.RecordBatch.from_struct_array, structs)):
            yield pa.RecordBatch.from_pydict(func(batch), schema).to_struct_array()

    return apply(F.struct(safe_text(), *extra_cols))


def parse_arrow_schema(ddl: str) -> pa.Schema:
    """Parse a DDL string into an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))
