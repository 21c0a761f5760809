"""The NumPy arithmetic that tasks run on their Arrow batches."""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# These functions travel with the task, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CELLS_PER_PRODUCT = 1 << 20


class SparseBatch:
    """A batch of sparse rows, from lists of bucket numbers and lists of amounts."""

    def __init__(self, buckets: pa.ListArray, amounts: pa.ListArray):
        self._size = len(buckets)
        self._row = buckets.value_parent_indices().to_numpy()
        self._bucket = buckets.flatten().to_numpy().astype(np.intp)
        self._amount = amounts.flatten().to_numpy().astype(np.float64)

    def totals(self) -> np.ndarray:
        """The sum of each row."""
        return np.bincount(self._row, self._amount, self._size)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Rows x components: each row's dot product with each of ``weights``."""
        products = (component[self._bucket] * self._amount for component in weights)
        return np.stack(
            [np.bincount(self._row, terms, self._size) for terms in products], axis=1
        )

    def add_to(self, sums: np.ndarray, shares: np.ndarray) -> None:
        """Add each row to each component of ``sums``, scaled by its share in that component."""
        for component, share in zip(sums, shares.T):
            component += np.bincount(
                self._bucket, share[self._row] * self._amount, len(component)
            )


AssignmentFn = Callable[[np.ndarray, SparseBatch], np.ndarray]


def sum_by_share(
    batches: Iterator[pa.RecordBatch], weights: np.ndarray, sharing: AssignmentFn
) -> Iterator[pa.RecordBatch]:
    """Reduce all rows of a task to one weighted sum per component: ``bucket, sums``."""
    sums = np.zeros(weights.shape)
    for batch in batches:
        rows = SparseBatch(batch["buckets"], batch["amounts"])
        rows.add_to(sums, sharing(rows.scores(weights), rows))
    used = np.flatnonzero(sums.any(axis=0))
    yield pa.record_batch(
        {"bucket": used.astype(np.int32), "sums": to_lists(sums.T[used])}
    )


def by_score(scores: np.ndarray, rows: SparseBatch) -> np.ndarray:
    """Shares equal to the scores, which makes a pass one step of power iteration."""
    return scores


def by_likelihood(scores: np.ndarray, rows: SparseBatch, evidence: float) -> np.ndarray:
    """Posteriors from log-likelihoods, softened as if no row had over ``evidence`` words."""
    softened = scores * (evidence / np.maximum(rows.totals(), evidence))[:, None]
    shares = np.exp(softened - softened.max(axis=1, keepdims=True))
    return shares / shares.sum(axis=1, keepdims=True)


def by_cosine(scores: np.ndarray, rows: SparseBatch, sharpness: float) -> np.ndarray:
    """Shares in proportion to a power of the cosine; none for a row that resembles nothing."""
    shares = scores**sharpness
    return shares / np.maximum(shares.sum(axis=1, keepdims=True), np.finfo(float).tiny)


def nearest_centres(
    vectors: pa.ListArray, centres: np.ndarray, count: int
) -> pa.ListArray:
    """For each vector, the numbers of the ``count`` centres with the greatest dot products."""
    return to_lists(_top_k_dot_products(to_matrix(vectors), centres, count)[0])


def nearest_words(queries: pa.Table, targets: pa.Table, count: int) -> pa.Table:
    """``word, neighbour, similarity``: the ``count`` targets with the greatest dot products.

    Both sides are ``id, vector``. Of targets that tie, the alphabetically first are taken.
    """
    targets = targets.sort_by("id")
    matrices = (
        to_matrix(side["vector"].combine_chunks()) for side in (queries, targets)
    )
    best, products = _top_k_dot_products(*matrices, count)
    words = queries["id"].take(np.arange(len(queries)).repeat(best.shape[1]))
    found = [words, targets["id"].take(best.ravel()), products.ravel()]
    return pa.table(found, ["word", "neighbour", "similarity"])


def _top_k_dot_products(
    queries: np.ndarray, targets: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    best = np.zeros((len(queries), min(count, len(targets))), np.int32)
    values = np.zeros(best.shape)
    step = max(1, _CELLS_PER_PRODUCT // max(len(targets), 1))
    for start in range(0, len(queries) if best.size else 0, step):
        part = slice(start, start + step)
        products = queries[part] @ targets.T
        rows = np.arange(len(products))
        for place in range(best.shape[1]):
            best[part, place] = chosen = products.argmax(axis=1)
            values[part, place] = products[rows, chosen]
            products[rows, chosen] = -np.inf
    return best, values


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """Each row scaled to length 1; a row of zeros stays."""
    lengths = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(lengths > 0, lengths, 1)


def to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1 if len(lists) else 0)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as lists."""
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, matrix.ravel()
    )
