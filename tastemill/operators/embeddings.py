"""Low-dimensional dense embeddings of TF-IDF vectors: truncated SVD by randomised subspace iteration.

See Halko, Martinsson and Tropp, "Finding structure with randomness", SIAM Review 53(2), 2011.
The item-term matrix stays distributed. Only a basis with one row per vocabulary term is transferred
between the driver and the executors.
"""

import logging
import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.arrays import SparseRows, from_matrix
from tastemill.operators.matrix_sums import sum_over_batches
from tastemill.operators.text_model import TextModel

log = logging.getLogger(__name__)

_OVERSAMPLING = 3
_MAX_PASSES = 30
_CONVERGENCE_TOLERANCE = 0.005
# Each task returns a basis-sized matrix, so it needs enough items to amortise that cost.
_MIN_TASK_ITEMS = 2048


def fit_components(model: TextModel, n_components: int, seed: int = 0) -> np.ndarray:
    """Return the top orthonormal SVD components as a matrix of shape (n_terms, n_components).

    Iteration stops once the captured energy converges. If there are fewer terms than
    ``n_components``, the extra components are zero.
    """
    components = np.zeros((model.n_terms, n_components))
    subspace_dim = min(model.n_terms, _OVERSAMPLING * n_components)
    if subspace_dim == 0:
        return components

    n_tasks = math.ceil(model.vectors.count() / _MIN_TASK_ITEMS)
    vectors = model.vectors.select("terms", "weights").coalesce(n_tasks)
    sketch = np.random.default_rng(seed).standard_normal((model.n_terms, subspace_dim))
    energy = 0.0
    for _ in range(_MAX_PASSES):
        basis = np.linalg.qr(sketch).Q
        sketch = sum_over_batches(
            vectors, partial(_gram_product, basis=basis), basis.shape
        )
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
        prev_energy = energy
        energy = eigenvalues[-n_components:].sum()
        if (
            subspace_dim == model.n_terms
            or energy - prev_energy <= _CONVERGENCE_TOLERANCE * energy
        ):
            break
    else:
        log.warning("the directions were still improving after %d passes", _MAX_PASSES)
    top_components = np.linalg.qr(sketch @ eigenvectors[:, ::-1][:, :n_components]).Q
    components[:, : top_components.shape[1]] = top_components
    return components


def embedding(components: np.ndarray) -> Column:
    """Project the sparse vector in the ``terms`` and ``weights`` columns onto ``components``."""

    @F.arrow_udf("array<float>")
    def project(terms: pa.Array, weights: pa.Array) -> pa.Array:
        coordinates = SparseRows.from_lists(terms, weights).times_dense(components)
        return from_matrix(coordinates.astype(np.float32))

    return project("terms", "weights")


def components_table(model: TextModel, components: np.ndarray) -> DataFrame:
    """Return each term with its ``loadings``, one per component, for embedding new text."""
    columns = {
        "term_index": np.arange(len(components)),
        "loadings": from_matrix(components),
    }
    loadings = model.vocabulary.sparkSession.createDataFrame(pa.table(columns))
    return model.vocabulary.select("term_index", "term", "idf").join(
        loadings, "term_index"
    )


def _gram_product(batch: pa.RecordBatch, basis: np.ndarray) -> np.ndarray:
    items = SparseRows.from_lists(batch["terms"], batch["weights"])
    return items.transposed(len(basis)).times_dense(items.times_dense(basis))
