import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.functions.arrays import SparseRows, round_half_up
from tastemill.functions.top_k import (
    MIN_POSITIVE_SCORE,
    MIN_SCORE,
    BLOCK_COLUMNS,
    ScoreBlocks,
    column_blocks,
    top_k,
    top_k_by_row,
)


@settings(max_examples=80, deadline=None, database=None)
@given(
    seed=st.integers(0, 2**32),
    width=st.sampled_from([1, 7, BLOCK_COLUMNS, 3 * BLOCK_COLUMNS + 5]),
    n_values=st.sampled_from([1, 3, 100, 10**7]),
    most=st.sampled_from([1, 10, 5000]),
    least=st.sampled_from([MIN_SCORE, MIN_POSITIVE_SCORE]),
    excess=st.sampled_from([0.0, 1e-5]),
    rising=st.booleans(),
)
def test_top_k_matches_full_stable_sort(
    seed, width, n_values, most, least, excess, rising
):
    rng = np.random.default_rng(seed)
    matrix = (rng.integers(n_values, size=(5, width)) - n_values // 2) * 3e-7
    matrix = np.sort(matrix, axis=1) if rising else matrix
    k = rng.integers(1, most + 1, size=5)
    exclusion_mask = rng.random(matrix.shape) < rng.choice([0.0, 0.3, 1.0], size=(5, 1))
    approx_scores = matrix + excess * rng.random(matrix.shape)
    exact_score_fn = (lambda rows, columns: matrix[rows, columns]) if excess else None

    exclusions = SparseRows.from_dense(matrix, exclusion_mask)
    results = top_k(
        ScoreBlocks(column_blocks(approx_scores), excess, exact_score_fn),
        k,
        least,
        exclusions,
    )

    for row, scores in enumerate(round_half_up(matrix, 6)):
        order = np.argsort(-scores, kind="stable")
        expected = order[~exclusion_mask[row, order] & (matrix[row, order] >= least)][
            : k[row]
        ]
        actual = results.take(np.array([row]))
        assert actual.columns.tolist() == expected.tolist()
        assert actual.values.tolist() == scores[expected].tolist()


@pytest.mark.parametrize(
    "least", [MIN_SCORE, MIN_POSITIVE_SCORE, np.linspace(-1e-6, 1e-6, 6)]
)
@pytest.mark.parametrize("n_values", [1, 100, 10**7])
def test_top_k_by_row_matches_blockwise_top_k(least, n_values):
    rng = np.random.default_rng(0)
    matrix = (
        rng.integers(n_values, size=(6, 3 * BLOCK_COLUMNS)) - n_values // 2
    ) * 3e-7
    k = np.array([1, 10, 10, 10, 5000, 2**31 - 1], np.int32)
    exclusion_mask = rng.random(matrix.shape) < np.array(
        [[0], [0.3], [0.999], [1], [0.3], [0.3]]
    )
    exclusions = SparseRows.from_dense(matrix, exclusion_mask)

    actual = top_k_by_row(matrix.copy(), k, least, exclusions)

    expected = top_k(ScoreBlocks(column_blocks(matrix)), k, least, exclusions)
    assert actual.to_lists(actual.columns) == expected.to_lists(expected.columns)
    assert actual.values.tolist() == expected.values.tolist()


def test_halves_round_away_from_zero():
    assert round_half_up(np.array([0.5, -0.5, 2.5, -0.4]), 0).tolist() == [
        1.0,
        -1.0,
        3.0,
        0.0,
    ]


@pytest.mark.parametrize("density", [0.0, 0.05, 1.0])
def test_sparse_rows_match_dense_arithmetic(density):
    rng = np.random.default_rng(0)
    matrix = rng.random((300, 40)) * (rng.random((300, 40)) < density)
    other = rng.random((40, 6))
    sparse = SparseRows.from_dense(matrix, matrix > 0)

    assert np.array_equal(sparse.dense(40), matrix)
    assert np.array_equal(sparse.transposed(40).dense(300), matrix.T)
    assert np.array_equal(sparse.take(np.array([5, 0, 5])).dense(40), matrix[[5, 0, 5]])
    assert np.allclose(sparse.by_column(40), matrix.T)
    assert np.allclose(sparse.times_dense(other), matrix @ other)
    assert np.allclose(sparse.norms(), np.linalg.norm(matrix, axis=1))
