"""Least squares over many small designs at once, from distributed cross-product matrices.

A design is a DataFrame with key columns and one ``array<double>`` column
``z`` holding a row's regressors and targets.  ``gram`` reduces every key's
rows to the matrix ``Z'Z``: each partition adds up its own partial matrices
with NumPy and only ``m x m`` cells per key leave the task; a shuffle on
``(key, cell)`` sums them.  ``solve_groups`` then hands each key's matrix,
whose size depends on the design width and not on the number of rows, to a
function running on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def gram(design: DataFrame, keys: Sequence[str], z: str = "z") -> DataFrame:
    """``(keys..., i, j, v)`` cells of ``Z'Z`` per key, for rows whose ``z`` has no null."""
    keys = list(keys)
    complete = design.select(*keys, z).filter(~F.exists(z, lambda x: x.isNull() | F.isnan(x)))
    key_fields = [f for f in complete.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + [T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()),
                                        T.StructField("v", T.DoubleType())])

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict[tuple, np.ndarray] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            for key, part in pdf.groupby(keys, sort=False, dropna=False):
                key = key if isinstance(key, tuple) else (key,)
                mat = np.vstack(part[z].to_numpy()).astype(np.float64)
                prod = mat.T @ mat
                acc[key] = acc[key] + prod if key in acc else prod
        for key, prod in acc.items():
            m = prod.shape[0]
            ii, jj = np.meshgrid(np.arange(m), np.arange(m), indexing="ij")
            data = {name: [value] * (m * m) for name, value in zip(keys, key)}
            data.update(i=ii.ravel().astype(np.int32), j=jj.ravel().astype(np.int32), v=prod.ravel())
            yield pd.DataFrame(data)

    cells = complete.mapInPandas(partials, schema)
    return cells.groupBy(*keys, "i", "j").agg(F.sum("v").alias("v"))


def matrix_of(pdf: pd.DataFrame) -> np.ndarray:
    """The dense matrix of one group's ``(i, j, v)`` cells."""
    m = int(max(pdf["i"].max(), pdf["j"].max())) + 1
    mat = np.zeros((m, m))
    mat[pdf["i"].to_numpy(), pdf["j"].to_numpy()] = pdf["v"].to_numpy()
    return mat


def matrices_by(pdf: pd.DataFrame, spec: str) -> dict:
    """Cross-product matrices of one group, keyed by the values of ``spec``."""
    return {k: matrix_of(part) for k, part in pdf.groupby(spec)}


def solve_groups(cells: DataFrame, keys: Sequence[str], fn: Callable[[tuple, pd.DataFrame], list[tuple]],
                 schema: str | T.StructType) -> DataFrame:
    """Apply ``fn(key, cells)`` to each key's matrix cells on the executors; ``fn`` returns output rows.

    A group holds the ``m x m`` cells of a few designs, never the data rows.
    """
    keys = list(keys)
    names = _names(schema)

    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame.from_records(fn(tuple(key), pdf), columns=names)

    return cells.groupBy(*keys).applyInPandas(run, schema)


def _names(schema: str | T.StructType) -> list[str]:
    if isinstance(schema, T.StructType):
        return schema.names
    return [part.strip().split(" ")[0] for part in schema.split(",")]


def _scale(xx: np.ndarray) -> np.ndarray:
    d = np.sqrt(np.clip(np.diag(xx), 0.0, None))
    d[d == 0] = 1.0
    return np.outer(d, d)


def full_rank(xx: np.ndarray) -> bool:
    """Whether the columns behind a cross-product block are linearly independent."""
    return bool(np.linalg.eigvalsh(xx / _scale(xx)).min() > 1e-12)


def scaled_pinv(xx: np.ndarray) -> np.ndarray:
    """Pseudo-inverse of a cross-product block after equilibrating it by its diagonal.

    Scaling removes the ill-conditioning that comes only from series on very
    different scales; an all-zero column (a series that never moves) is left
    unscaled and gets a zero coefficient.
    """
    scale = _scale(xx)
    return np.linalg.pinv(xx / scale, rcond=1e-13, hermitian=True) / scale


def ols(mat: np.ndarray, x_idx: Sequence[int], y_idx: int) -> tuple[np.ndarray, float, np.ndarray]:
    """Coefficients, residual sum of squares and ``(X'X)^-1`` from a cross-product matrix.

    The normal equations are equilibrated (scaled by the diagonal) before
    solving, so series on very different scales do not lose precision.
    """
    x_idx = list(x_idx)
    xx = mat[np.ix_(x_idx, x_idx)]
    xy = mat[x_idx, y_idx]
    inv = scaled_pinv(xx)
    beta = inv @ xy
    ssr = float(mat[y_idx, y_idx] - beta @ xy)
    return beta, max(ssr, 0.0), inv


def ssr_multi(mat: np.ndarray, x_idx: Sequence[int], y_idx: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Coefficient matrix ``B`` (regressors x targets) and residual cross-products ``U'U``."""
    x_idx, y_idx = list(x_idx), list(y_idx)
    xx = mat[np.ix_(x_idx, x_idx)]
    xy = mat[np.ix_(x_idx, y_idx)]
    yy = mat[np.ix_(y_idx, y_idx)]
    inv = scaled_pinv(xx)
    b = inv @ xy
    uu = yy - xy.T @ b
    return b, (uu + uu.T) / 2.0
