"""Moment kernel: least squares, cross-validation and feature elimination from one pass.

One aggregation gives, per group (a fold or a split), the row count, the sums
and the cross-products of the shifted columns ``[x, y]``.  Every least-squares
fit, held-out error, correlation matrix and elimination step is then a small
p x p computation on the driver: the data is scanned once however many
subsets are tried.  Shifting by the column means first keeps the sums well
conditioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type


@dataclass
class Moments:
    """Sums over one group of rows of z = v - shift for v = [features..., label]."""

    names: list[str]
    shift: np.ndarray
    n: float
    s: np.ndarray
    S: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.names, self.shift, self.n + other.n, self.s + other.s, self.S + other.S)

    def __sub__(self, other: "Moments") -> "Moments":
        return Moments(self.names, self.shift, self.n - other.n, self.s - other.s, self.S - other.S)

    @property
    def mean(self) -> np.ndarray:
        return self.shift + self.s / self.n

    def centered(self) -> np.ndarray:
        """Sum of (v - mean)(v - mean)^T."""
        return self.S - np.outer(self.s, self.s) / self.n

    def subset(self, idx: list[int]) -> "Moments":
        idx = list(idx)
        return Moments([self.names[i] for i in idx], self.shift[idx], self.n, self.s[idx],
                       self.S[np.ix_(idx, idx)])


def column_means(df: DataFrame, columns: list[str]) -> np.ndarray:
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(columns)]).first()
    return np.array([row[f"m{i}"] if row[f"m{i}"] is not None else 0.0 for i in range(len(columns))])


def compute_moments(df: DataFrame, features: list[str], label: str, by: str | None = None,
                    shift: np.ndarray | None = None) -> dict[object, Moments]:
    """Per-group moments of [features, label]; rows with a null among them are left out."""
    names = list(features) + [label]
    data = df.select(*([F.col(by)] if by else []), *[F.col(c).cast("double").alias(f"v{i}")
                                                      for i, c in enumerate(names)]).na.drop(
        subset=[f"v{i}" for i in range(len(names))])
    if shift is None:
        shift = column_means(data, [f"v{i}" for i in range(len(names))])
    shift = np.array(shift, dtype=float)
    k = len(names)
    key = F.col(by) if by else F.lit(0)
    keyed = data.select(key.alias("key"), *[f"v{i}" for i in range(k)])

    def task_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per key, the row count, the sums and the cross-products of a task's rows in one square matrix."""
        sums = {}
        for batch in batches:
            coded = batch.column(0).dictionary_encode(null_encoding="encode")
            codes = coded.indices.to_numpy()
            z = np.stack([np.ones(len(codes)), *[c.to_numpy() - m for c, m in zip(batch.columns[1:], shift)]])
            for code, group in enumerate(coded.dictionary.to_pylist()):
                rows = np.ascontiguousarray(z[:, codes == code])
                # Pair by pair, equal columns get equal sums to the last bit, so that ties between them stay ties.
                products = sums.setdefault(group, np.zeros((k + 1, k + 1)))
                for i in range(k + 1):
                    for j in range(i, k + 1):
                        products[i, j] += rows[i] @ rows[j]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), key_type), pa.array([m.ravel().tolist() for m in sums.values()],
                                                                                   pa.list_(pa.float64()))], ["key", "products"])

    key_type = to_arrow_type(keyed.schema["key"].dataType)
    per_task = keyed.mapInArrow(task_sums, T.StructType([keyed.schema["key"],
                                                         T.StructField("products", T.ArrayType(T.DoubleType()))]))
    products = {} if by else {None: np.zeros((k + 1, k + 1))}
    for row in per_task.collect():
        group = row["key"] if by else None
        products[group] = products.get(group, 0.0) + np.array(row["products"]).reshape(k + 1, k + 1)
    out = {}
    for group, upper in products.items():
        m = upper + np.triu(upper, 1).T
        out[group] = Moments(names, shift, float(m[0, 0]), m[0, 1:].copy(), m[1:, 1:].copy())
    return out


def total(groups: dict[object, Moments]) -> Moments:
    items = list(groups.values())
    acc = items[0]
    for m in items[1:]:
        acc = acc + m
    return acc


@dataclass
class LinearFit:
    """Least-squares coefficients in original units."""

    features: list[str]
    intercept: float
    coefficients: np.ndarray


def solve_ols(m: Moments, rcond: float = 1e-12) -> LinearFit:
    """OLS with intercept from moments; the least-norm solution when it is not unique."""
    p = len(m.names) - 1
    C = m.centered()
    Cxx, Cxy = C[:p, :p], C[:p, p]
    d = np.sqrt(np.clip(np.diag(Cxx), 0, None))
    live = d > 1e-12 * max(1.0, float(d.max()) if p else 1.0)
    beta = np.zeros(p)
    if live.any():
        idx = np.where(live)[0]
        R = Cxx[np.ix_(idx, idx)] / np.outer(d[idx], d[idx])
        rhs = Cxy[idx] / d[idx]
        u, sv, vt = np.linalg.svd(R)
        if sv.min() > rcond * sv.max():
            beta[idx] = np.linalg.solve(R, rhs) / d[idx]
        else:
            beta[idx] = np.linalg.lstsq(Cxx[np.ix_(idx, idx)], Cxy[idx], rcond=rcond)[0]
    means = m.mean
    intercept = float(means[p] - beta @ means[:p])
    return LinearFit(m.names[:p], intercept, beta)


def sse(m: Moments, fit: LinearFit) -> float:
    """Sum of squared residuals of a fit over the rows summarized by m (same column order)."""
    p = len(m.names) - 1
    k = fit.intercept - m.shift[p] + fit.coefficients @ m.shift[:p]
    w = np.concatenate([-fit.coefficients, [1.0]])
    return float(w @ m.S @ w - 2.0 * k * (w @ m.s) + m.n * k * k)


def sst(m: Moments) -> float:
    p = len(m.names) - 1
    return float(m.S[p, p] - m.s[p] ** 2 / m.n)


def r2(m: Moments, fit: LinearFit) -> float | None:
    t = sst(m)
    return None if t <= 0 else 1.0 - sse(m, fit) / t


def correlation_matrix(m: Moments) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlations of all columns; entries of a constant column are NaN. Returns (R, is_constant)."""
    C = m.centered()
    d = np.sqrt(np.clip(np.diag(C), 0, None))
    const = d <= 1e-12 * max(1.0, float(d.max()))
    with np.errstate(invalid="ignore", divide="ignore"):
        R = C / np.outer(d, d)
    R[const, :] = np.nan
    R[:, const] = np.nan
    return np.clip(R, -1.0, 1.0), const


@dataclass
class EliminationResult:
    features: list[str]
    support: list[bool]
    ranking: list[int]
    n_features: int
    scores: dict[int, list[float]]


def _eliminate(train: Moments, keep: list[int], min_features: int, held: Moments | None,
               step_scores: dict[int, float]) -> list[int]:
    """Recursive elimination on train moments; returns feature indexes in the order they were dropped."""
    p = len(train.names) - 1
    current = list(keep)
    dropped = []
    while True:
        sub = train.subset(current + [p])
        fit = solve_ols(sub)
        if held is not None:
            score = r2(held.subset(current + [p]), fit)
            step_scores[len(current)] = score if score is not None else float("nan")
        if len(current) <= min_features:
            break
        worst = int(np.argmin(np.abs(fit.coefficients)))
        dropped.append(current.pop(worst))
    return dropped + current[::-1]


def rfecv(folds: dict[object, Moments], min_features: int = 1, candidates: list[int] | None = None) -> EliminationResult:
    """Recursive feature elimination with cross-validated R^2, one feature per step.

    Each fold eliminates on the other folds' moments (total minus fold) and is
    scored on its own.  The size with the best mean score wins, ties to fewer
    features, and a final elimination over all rows picks the features.
    """
    all_m = total(folds)
    p = len(all_m.names) - 1
    keep = list(range(p)) if candidates is None else list(candidates)
    scores: dict[int, list[float]] = {}
    for key, fold in folds.items():
        step_scores: dict[int, float] = {}
        _eliminate(all_m - fold, keep, min_features, fold, step_scores)
        for size, sc in step_scores.items():
            scores.setdefault(size, []).append(sc)
    mean_scores = {size: float(np.nanmean(v)) for size, v in scores.items()}
    best = max(mean_scores.values())
    n_best = min(size for size, v in mean_scores.items() if v == best)
    order = _eliminate(all_m, keep, 1, None, {})
    # order: dropped first ... kept last; ranking 1 for the n_best survivors.
    ranking = {}
    survivors = order[len(order) - n_best:]
    for idx in survivors:
        ranking[idx] = 1
    for pos, idx in enumerate(reversed(order[:len(order) - n_best]), start=2):
        ranking[idx] = pos
    names = all_m.names[:p]
    support = [i in survivors for i in range(p)]
    rank_list = [ranking.get(i, len(keep) + 1) for i in range(p)]
    return EliminationResult(names, support, rank_list, n_best, scores)
