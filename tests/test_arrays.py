"""Tests for prefetching and rebatching Arrow record batches."""

import numpy as np
import pyarrow as pa

from shortlist.arrays import PREFETCH_BATCHES, prefetch_batches, rebatch


def test_prefetched_batches_are_not_held_in_memory():
    consumed = []
    num_rows = 100_000
    num_batches = 2 * PREFETCH_BATCHES + 1

    def generate_batches():
        for index in range(num_batches):
            consumed.append(index)
            yield pa.record_batch({"number": pa.repeat(index, num_rows)})

    baseline_bytes = pa.total_allocated_bytes()
    for index, batch in zip(
        range(num_batches), prefetch_batches(generate_batches()), strict=True
    ):
        np.testing.assert_array_equal(batch["number"], np.full(num_rows, index))
        assert len(consumed) == min(
            (index // PREFETCH_BATCHES + 1) * PREFETCH_BATCHES, num_batches
        )
        assert pa.total_allocated_bytes() - baseline_bytes < 3 * batch.nbytes
    assert not list(prefetch_batches([]))


def test_rebatch_preserves_all_rows_in_order():
    source = pa.record_batch({"number": np.arange(23)})
    batches = list(rebatch([source[:2], source[2:2], source[2:4], source[4:]], 5))
    assert [len(batch) for batch in batches] == [5, 5, 5, 5, 3]
    assert pa.Table.from_batches(batches)["number"].to_pylist() == list(range(23))
    assert not list(rebatch([source[:0]], 5))
