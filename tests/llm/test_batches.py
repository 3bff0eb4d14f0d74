"""Tests that chunks stay bounded and that prefetching during a stall neither drops input nor swallows errors."""

import time

import numpy as np
import pytest

from terranest.llm.batches import chunk_slices, prefetch_on_stall


def test_chunks_cover_all_rows_and_end_after_oversized_row():
    assert list(chunk_slices(np.array([4, 4, 4, 50, 0, 1]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert list(chunk_slices(np.array([]))) == []


def test_prefetches_input_while_consumer_is_stalled():
    batches = iter(range(4))
    results = prefetch_on_stall(
        lambda inputs: (-n for n in inputs), batches, patience=0.01
    )
    assert next(results) == 0
    time.sleep(0.5)
    assert list(batches) == [] and list(results) == [-1, -2, -3]


def test_prefetch_error_is_propagated():
    results = prefetch_on_stall(iter, (1 / n for n in (1, 0)), patience=0.01)
    next(results)
    time.sleep(0.2)
    with pytest.raises(ZeroDivisionError):
        next(results)
