from functools import partial
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from reelwright.similarity import shelves, sparse


def test_multi_block_scan_returns_exact_top_k_with_few_merges(monkeypatch):
    rng = np.random.default_rng(0)
    matrix = (rng.random((1200, 600)) < 0.05) * rng.random((1200, 600))
    matrix[::100] = matrix[0]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    features = [np.flatnonzero(row) for row in matrix]
    weights = [row[row > 0] for row in matrix]
    vectors = pa.table(
        {
            "movie_id": np.arange(1200),
            "features": features,
            "weights": weights,
            "floor": [0.1] * 1200,
        }
    )
    monkeypatch.setattr(
        shelves, "read_block", lambda entry: vectors.slice(1170 - 30 * entry["box"], 30)
    )
    monkeypatch.setattr(
        shelves, "keep_best", merge_spy := Mock(wraps=shelves.keep_best)
    )

    block_manifest = pa.table({"box": np.arange(40)})
    kernel = partial(sparse.best_matches, k=5)
    (actual,), cosines = (
        shelves.search_shelf(vectors, block_manifest, kernel, sparse.HIT_COLUMNS, 5),
        matrix @ matrix.T,
    )
    expected_ids = np.argsort(-cosines.round(9), kind="stable")[:, :5]
    assert np.array_equal(actual["neighbour_id"].reshape(-1, 5), expected_ids)
    assert actual["similarity"] == pytest.approx(
        np.take_along_axis(cosines, expected_ids, axis=1).ravel(), abs=1e-12
    )
    assert merge_spy.call_count <= 12
