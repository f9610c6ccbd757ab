"""Per-group minimum covariance determinant (MCD) estimation, using only built-in functions.

The estimate is the mean and covariance of the most concentrated subset holding a given fraction of a
group. Each concentration step (C-step) refits on the rows nearest to the current estimate, which
lowers the determinant (Rousseeuw and Van Driessen 1999). Steps run to convergence from two initial
estimates, the median and the mean, and the fit with the lower determinant is selected.

No step sorts or collects a group. Rows are aggregated into narrow distance bins (`shell`) before the
shuffle and the subset is selected from those bins, so arbitrarily skewed groups are supported.
"""

from __future__ import annotations

from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateflow.functions.barriers import optimizer_barrier
from plateflow.operators.joins import lookup_join
from plateflow.sources.scratch import stage, staged

_BINS_PER_LOG_UNIT = 16
_CONVERGENCE_TOLERANCE = 0.01
_MAX_ITERATIONS = 20
# Rows within this distance quantile are included in the final reweighted estimate.
_REWEIGHTING_QUANTILE = 0.975

_FIT_KEYS = ["scope", "start"]


@staged
def robust_estimates(points: DataFrame, size: int, support: float) -> DataFrame:
    """Estimate the `centre` and flattened `precision` matrix of the `point` vectors per `scope`.

    `points` is read multiple times. Scale each of the `size` dimensions so that a difference of 1
    is negligible: every variance is regularized by adding 1, which keeps the covariance from
    becoming singular when a dimension is constant within the subset.
    """
    fits = stage(_compute_initial_estimates(points, size))
    for _ in range(_MAX_ITERATIONS):
        bins = _aggregate_distance_bins(points, fits, size)
        window = Window.partitionBy(*_FIT_KEYS)
        remaining_rows = F.ceil(support * F.sum("rows").over(window)) - F.sum(
            "rows"
        ).over(window.orderBy("shell"))
        weight = F.greatest(
            F.lit(0.0), F.least(F.lit(1.0), remaining_rows / F.col("rows") + 1)
        )
        fits = stage(_refit(bins.withColumn("weight", weight), size, support))
        if fits.filter(
            F.col("before") - F.col("log_determinant") > _CONVERGENCE_TOLERANCE
        ).isEmpty():
            break

    min_determinant_fit = F.min_by(
        F.struct(*fits.columns), F.struct("log_determinant", "start")
    )
    best_fits = stage(
        fits.groupBy("scope").agg(min_determinant_fit.alias("fit")).select("fit.*")
    )
    max_bin = _distance_bin(F.lit(chi_squared_quantile(_REWEIGHTING_QUANTILE, size)))
    inliers = _aggregate_distance_bins(points, best_fits, size).filter(
        F.col("shell") <= max_bin
    )
    reweighted = _refit(
        inliers.withColumn("weight", F.lit(1.0)), size, _REWEIGHTING_QUANTILE
    )
    return reweighted.select("scope", "centre", "precision")


def squared_distance(size: int) -> Column:
    """Return the squared Mahalanobis distance from `point` to `centre`, given `precision`."""
    terms = [
        f"{1 + (i != j)} * precision[{i * size + j}]"
        f" * (point[{i}] - centre[{i}]) * (point[{j}] - centre[{j}])"
        for i, j in _upper_triangle(size)
    ]
    return F.abs(F.expr(" + ".join(terms)))


def chi_squared_quantile(probability: float, dof: int) -> float:
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    """Approximate the cube root of chi-squared / `dof` as normal (Wilson and Hilferty 1931)."""
    variance = 2 / (9 * dof)
    return NormalDist(1 - variance, variance**0.5)


def _consistency_factor(fraction: float, size: int) -> float:
    """Return the correction for a covariance fitted on the central `fraction` of normal data."""
    if fraction >= 1:
        return 1.0
    scaled_cutoff = chi_squared_quantile(fraction, size) / (size + 2)
    return fraction / _wilson_hilferty_distribution(size + 2).cdf(
        scaled_cutoff ** (1 / 3)
    )


def _compute_initial_estimates(points: DataFrame, size: int) -> DataFrame:
    """Return identity-covariance estimates centred on the median and the mean of each scope."""

    def aggregate_dimensions(template: str) -> Column:
        return F.expr(f"array({', '.join(template.format(i) for i in range(size))})")

    # Rounding keeps cardinality low, so the exact median needs little memory.
    centres = F.array(
        aggregate_dimensions("median(round(point[{}]))"),
        aggregate_dimensions("avg(point[{}])"),
    )
    identity = [float(i == j) for i in range(size) for j in range(size)]
    return (
        points.groupBy("scope")
        .agg(centres.alias("centres"))
        .select("scope", F.posexplode("centres").alias("start", "centre"))
        .withColumns(
            {"precision": F.lit(identity), "log_determinant": F.lit(float("inf"))}
        )
    )


def _distance_bin(distance: Column) -> Column:
    return F.floor(F.log1p(distance) * _BINS_PER_LOG_UNIT)


def _aggregate_distance_bins(
    points: DataFrame, fits: DataFrame, size: int
) -> DataFrame:
    """Compute the count (`rows`), `sums` and sums of `products` per fit and distance bin."""
    sums = ", ".join(f"sum(point[{i}])" for i in range(size))
    products = ", ".join(
        f"sum(point[{i}] * point[{j}])" for i, j in _upper_triangle(size)
    )
    binned = lookup_join(points, fits, "scope").withColumn(
        "shell", _distance_bin(squared_distance(size))
    )
    return binned.groupBy(
        *_FIT_KEYS, F.col("log_determinant").alias("before"), "shell"
    ).agg(
        F.count("*").alias("rows"),
        F.expr(f"array({sums})").alias("sums"),
        F.expr(f"array({products})").alias("products"),
    )


def _refit(bins: DataFrame, size: int, fraction: float) -> DataFrame:
    """Refit from distance bins that, weighted by `weight`, cover `fraction` of each scope."""

    def weighted_mean_sql(column: str, index: int) -> str:
        return f"sum(weight * {column}[{index}]) / sum(weight * rows)"

    pairs = _upper_triangle(size)
    centre = ", ".join(weighted_mean_sql("sums", i) for i in range(size))
    products = ", ".join(
        weighted_mean_sql("products", index) for index in range(len(pairs))
    )
    moments = bins.groupBy(*_FIT_KEYS, "before").agg(
        F.expr(f"array({centre})").alias("centre"),
        F.expr(f"array({products})").alias("products"),
    )
    covariance = ", ".join(
        f"(products[{pairs.index((min(i, j), max(i, j)))}] - centre[{i}] * centre[{j}])"
        f" * {_consistency_factor(fraction, size)}D + {i == j:d}"
        for i in range(size)
        for j in range(size)
    )
    inverse = optimizer_barrier(_invert(F.expr(f"array({covariance})"), size)).alias(
        "inverse"
    )
    inverted = moments.select(*_FIT_KEYS, "before", "centre", inverse)
    return inverted.select(*_FIT_KEYS, "before", "centre", "inverse.*")


def _invert(matrix: Column, size: int) -> Column:
    """Invert a flattened positive definite matrix, returning `precision` and `log_determinant`."""

    def eliminate(acc: Column, k: Column) -> Column:
        entries = acc["precision"]
        pivot = entries[k * size + k]

        def update_entry(value: Column, index: Column) -> Column:
            row, column = F.floor(index / size), index % size
            return (
                F.when((row == k) & (column == k), 1 / pivot)
                .when(row == k, value / pivot)
                .when(column == k, -value / pivot)
                .otherwise(
                    value - entries[row * size + k] * entries[k * size + column] / pivot
                )
            )

        return _inversion_struct(
            F.transform(entries, update_entry), acc["log_determinant"] + F.log(pivot)
        )

    pivots = F.sequence(F.lit(0), F.lit(size - 1))
    return F.aggregate(pivots, _inversion_struct(matrix, F.lit(0.0)), eliminate)


def _inversion_struct(entries: Column, log_determinant: Column) -> Column:
    return F.struct(
        entries.alias("precision"), log_determinant.alias("log_determinant")
    )


def _upper_triangle(size: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(size), 2))
