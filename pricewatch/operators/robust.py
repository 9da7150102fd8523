"""Huber regression: a linear fit whose far-off rows pull with bounded force.

Rows lie above, below or within the band around the fit.  While no row changes
its side, the best fit follows from the sums and cross-products of each side,
so every round is one aggregation and a small solve; rounds end when the sides
no longer change the fit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.functions.expressions import sum_of
from pricewatch.operators.moments import Moments, column_means, compute_moments


@dataclass
class HuberFit:
    """``terms``: intercept and coefficients; rows further than ``band * scale`` from the fit are outliers."""

    terms: np.ndarray
    scale: float
    outliers: int


class Sides:
    """Sums over the rows within the band and over those beyond it, for rows [1, features..., label]."""

    def __init__(self, groups: dict[int, Moments], band: float, penalty: float):
        k = len(next(iter(groups.values())).names)
        none = np.zeros((k + 1, k + 1))
        full = {side: np.block([[np.array([[m.n]]), m.s[None, :]], [m.s[:, None], m.S]]) for side, m in groups.items()}
        self.within = full.get(0, none)
        self.pull = full.get(1, none)[0] - full.get(-1, none)[0]
        self.outliers = full.get(1, none)[0, 0] + full.get(-1, none)[0, 0]
        #: What a unit of scale costs, all rows together.
        self.price = self.within[0, 0] + self.outliers * (1 - band * band)
        self.band = band
        self.ridge = np.diag([0.0] + [penalty] * (k - 1))

    def squares(self, terms: np.ndarray) -> float:
        """Sum of squared residuals within the band."""
        r = np.append(-terms, 1.0)
        return max(0.0, float(r @ self.within @ r))

    def loss(self, terms: np.ndarray, scale: float) -> float:
        return (self.price * scale + self.squares(terms) / scale + 2 * self.band * float(np.append(-terms, 1.0) @ self.pull)
                + float(terms @ self.ridge @ terms))

    def best(self, terms: np.ndarray, scale: float, least: float) -> tuple[np.ndarray, float]:
        """The fit of least loss if every row stayed on its side."""
        if self.price <= 0:  # too many rows lie outside for any scale to be the best one
            return terms, 2 * scale
        for _ in range(1000):
            left = self.within[:-1, :-1] + scale * self.ridge
            terms = np.linalg.lstsq(left, self.within[:-1, -1] + self.band * scale * self.pull[:-1], rcond=1e-14)[0]
            before, scale = scale, max(least, float(np.sqrt(self.squares(terms) / self.price)))
            if abs(scale - before) <= 1e-13 * scale:
                break
        return terms, scale


def fit_huber(df: DataFrame, features: list[str], label: str, band: float = 1.35, penalty: float = 1e-4,
              max_rounds: int = 200) -> HuberFit | None:
    """Minimise the Huber loss with its scale and a ridge penalty; None without rows.

    Rows with a null are left out.  If a plane passes through nearly all rows,
    the scale ends at a billionth of the label's deviation.
    """
    data = df.select(*[F.col(c).cast("double").alias(c) for c in [*features, label]]).na.drop()
    shift = np.append(np.zeros(len(features)), column_means(data, [label]))
    start = compute_moments(data, features, label, shift=shift)[None]
    if not start.n:
        return None
    sides = Sides({0: start}, band, penalty)
    deviation = float(np.sqrt(max(start.centered()[-1, -1], 0.0) / start.n)) or 1.0
    least = 1e-9 * deviation
    best, best_loss = None, np.inf
    terms, scale = sides.best(np.zeros(len(features) + 1), deviation, least)
    for _ in range(max_rounds):
        fitted = F.lit(float(terms[0] + shift[-1])) + sum_of([F.lit(float(b)) * F.col(c) for b, c in zip(terms[1:], features)])
        gap = F.col(label) - fitted
        side = F.when(gap > band * scale, 1).when(gap < -band * scale, -1).otherwise(0)
        sides = Sides(compute_moments(data.withColumn("side_", side), features, label, by="side_", shift=shift), band, penalty)
        loss = sides.loss(terms, scale)
        if best is None or loss <= best_loss + 1e-12 * abs(best_loss):
            best, best_loss = (terms, scale, int(sides.outliers)), loss
            terms, scale = sides.best(terms, scale, least)
        else:  # the step went too far
            terms, scale = (terms + best[0]) / 2, (scale + best[1]) / 2
        if max(np.abs(terms - best[0]).max(), abs(scale - best[1])) <= 1e-9 * (np.abs(terms).max() + scale):
            break
    terms = best[0].copy()
    terms[0] += shift[-1]
    return HuberFit(terms, best[1], best[2])
