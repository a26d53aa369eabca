"""Tests for the size of the input batches passed to each task."""

from musterbook.llm.tasks import BATCH_BYTES, map_partitions


def test_map_partitions_bounds_batch_size_without_truncating_texts(spark):
    def get_batch_sizes(batches):
        return (
            {"rows": [batch.num_rows], "bytes": [batch.nbytes]} for batch in batches
        )

    texts_df = spark.range(200, numPartitions=1).selectExpr(
        "repeat('x', 100000) AS text"
    )
    batches = map_partitions(
        texts_df, get_batch_sizes, "rows long, bytes long"
    ).collect()
    assert sum(batch.rows for batch in batches) == 200
    assert sum(batch.bytes for batch in batches) >= 200 * 100_000
    assert max(batch.bytes for batch in batches) <= BATCH_BYTES + 101_000
