"""Property-based tests for top-k selection in the scoring tasks, using score matrices with many ties."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from shelfmark.operators.arrays import BatchColumns
from shelfmark.operators.match import TopKSelector
from shelfmark.operators.scoring import Slab

SCORES = st.sampled_from(
    [-1.0, -1e-9, -0.0, 0.0, 0.5, 0.5 + 1e-12, 0.5 + 1e-9, 0.9, 1.0]
)
SEARCHES = st.builds(
    TopKSelector,
    k=st.integers(1, 4),
    distinct=st.just(["key"]),
    floor=st.sampled_from([-np.inf, 0.25]),
    unlike=st.sampled_from([None, "key"]),
)
deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=300
)


@st.composite
def slabs(draw) -> Slab:
    query_keys = draw(st.lists(st.integers(0, 30), min_size=1, max_size=4))
    catalogue_keys = sorted(draw(st.lists(st.integers(0, 30), min_size=1, max_size=60)))
    height = len(query_keys)
    width = len(catalogue_keys)
    scores = draw(arrays(np.float64, (height, width), elements=SCORES))
    batch = BatchColumns(pa.record_batch({"key": query_keys + catalogue_keys}))
    return Slab(scores, batch, np.arange(height), height + np.arange(width))


@deterministic_settings
@given(slabs(), SEARCHES)
def test_top_k_matches_full_sort_of_each_row(slab, selector):
    query_keys, catalogue_keys = slab.values("key")
    expected = []
    for row, scores in enumerate(slab.scores):
        best_by_key = {}
        for column in np.argsort(-scores.round(9), kind="stable"):
            if scores[column] > selector.floor and not (
                selector.unlike and catalogue_keys[column] == query_keys[row]
            ):
                best_by_key.setdefault(
                    catalogue_keys[column], (row, column, scores[column])
                )
        expected += list(best_by_key.values())[: selector.k]
    assert sorted(zip(*selector.pick(slab))) == sorted(expected)


@deterministic_settings
@given(slabs(), SEARCHES)
def test_selected_scores_meet_cutoff(slab, selector):
    cutoffs = selector.cutoff(slab)
    rows, _, scores = selector.pick(slab)
    assert (scores >= cutoffs[rows, 0] - 1e-9).all()
