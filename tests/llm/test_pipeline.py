"""The corpus pipeline and the ways its stages treat odd tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from voxtable.llm import near_duplicates

CLASHES = "doc_id long, text string, lang string, source string, n_chars long, lang_pred string, score string, n_lines int, size string, taken int, ids string"


def test_only_shared_leaves_are_kept():
    leaf = np.array([1, 2, 2, 3, 4, 4, 4, 5, 6, 6])
    for cut in range(1, len(leaf)):
        batches = [pa.RecordBatch.from_arrays([pa.array(np.arange(len(leaf))[part]), pa.array(leaf[part])], ["id", "leaf"])
                   for part in (slice(0, cut), slice(cut, cut), slice(cut, None))]
        found = [i for b in near_duplicates._shared_leaves(iter(batches)) for i in b.column("id").to_pylist()]
        assert found == [1, 2, 4, 5, 6, 8, 9]
