import pyarrow as pa
from pyspark.sql import functions as F

from shortlist.llm.tasks import SLICE_BYTES, SMALL_BATCH_CONF
from shortlist.llm.workspace import Workspace


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "size": [batch.nbytes]})

    text = F.rpad(F.col("id").cast("string"), 10_000, "x").alias("text")
    texts_df = spark.range(2_000, numPartitions=1).select(text)
    with Workspace(spark, "batches") as workspace:
        batch_stats = workspace.table(
            texts_df.mapInArrow(measure_batches, "rows long, size long")
        ).collect()
    assert sum(batch.rows for batch in batch_stats) == 2_000
    assert max(batch.size for batch in batch_stats) < 4 * SLICE_BYTES
    assert all(spark.conf.get(key, None) is None for key in SMALL_BATCH_CONF)
