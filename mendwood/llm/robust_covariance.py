"""Minimum-covariance-determinant estimates for many groups of points at once, in built-in functions only.

The estimate of a group is the mean and covariance of the share `support` of its points whose covariance has the
least determinant. It is found by concentration steps (Rousseeuw and Van Driessen, 1999) from the coordinate-wise
median: keep the points nearest to the current estimate, estimate again, and repeat while the determinant falls.

A step is one pass over all points. Tasks add up moments per narrow band of distance, and the bands of a group are
then taken in order until they hold enough points. No group is ever sorted or gathered, whatever its size.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mendwood.local import broadcast_if_small
from mendwood.workspace import checkpoint

# Coordinates are multiples of this. Their sums are then exact in any order, and a median sees few distinct values.
GRID_STEP = 1 / 256
BANDS_PER_UNIT = 24
MAX_BROADCAST_GROUPS = 50_000
TOLERANCE = 0.01


def chi_squared_cdf(value: float, degrees: int) -> float:
    """The chi-squared distribution function, by the series of the incomplete gamma function."""
    shape, half = degrees / 2, value / 2
    if half <= 0:
        return 0.0
    terms = (
        (shape + n) * math.log(half) - half - math.lgamma(shape + n + 1)
        for n in range(int(value) + 100)
    )
    return math.fsum(map(math.exp, terms))


def chi_squared_quantile(probability: float, degrees: int) -> float:
    """The inverse of `chi_squared_cdf`."""
    low, high = 0.0, 200.0 + 4 * degrees
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_squared_cdf(middle, degrees) < probability
            else (low, middle)
        )
    return high


def round_to_grid(coordinate: Column) -> Column:
    """`coordinate` rounded as `fit_estimates` expects it."""
    return F.rint(coordinate / GRID_STEP) * GRID_STEP


def squared_mahalanobis_distance(dimension: int) -> Column:
    """The squared Mahalanobis distance of the column `point` from the columns `center` and `precision`."""
    offsets = [f"(point[{i}] - center[{i}])" for i in range(dimension)]
    terms = (
        f"{1 if i == j else 2} * precision[{i * dimension + j}] * {offsets[i]} * {offsets[j]}"
        for i, j in combinations_with_replacement(range(dimension), 2)
    )
    return F.expr(f"greatest({' + '.join(terms)}, 0 * center[0])")


def _invert_matrix(matrix: Column, dimension: int) -> Column:
    """The `precision` and `log_det` of a positive definite matrix, by Gauss-Jordan elimination in place."""

    def eliminate(state: Column, pivot_no: Column) -> Column:
        cells = state["precision"]
        pivot = cells[pivot_no * (dimension + 1)]

        def next_cell(cell: Column, index: Column) -> Column:
            row = (index / dimension).cast("int")
            column = index % dimension
            return (
                F.when(
                    row == pivot_no,
                    F.when(column == pivot_no, 1.0).otherwise(cell) / pivot,
                )
                .when(column == pivot_no, -cell / pivot)
                .otherwise(
                    cell
                    - cells[row * dimension + pivot_no]
                    * cells[pivot_no * dimension + column]
                    / pivot
                )
            )

        log_det = state["log_det"] + F.log(pivot)
        return F.struct(
            F.transform(cells, next_cell).alias("precision"), log_det.alias("log_det")
        )

    start = F.struct(matrix.alias("precision"), F.lit(0.0).alias("log_det"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(dimension - 1)), start, eliminate)


def _initialize_estimates(points: DataFrame, min_spread: Sequence[float]) -> DataFrame:
    axes = range(len(min_spread))
    return points.groupBy("group").agg(
        F.array(*(F.median(F.col("point")[i]) for i in axes)).alias("center"),
        F.lit([(i == j) / min_spread[i] ** 2 for i, j in product(axes, axes)]).alias(
            "precision"
        ),
        F.lit(math.inf).alias("log_det"),
    )


def _run_concentration_step(
    points: DataFrame, estimates: DataFrame, min_spread: Sequence[float], support: float
) -> DataFrame:
    """One concentration step. The band in which the subset fills up counts in part."""
    dimension = len(min_spread)
    axes = range(dimension)
    moments = {f"m{i}": f"point[{i}]" for i in axes}
    moments |= {
        f"m{i}_{j}": f"point[{i}] * point[{j}]"
        for i, j in combinations_with_replacement(axes, 2)
    }
    bands = (
        points.join(estimates, "group")
        .groupBy(
            "group",
            F.floor(
                BANDS_PER_UNIT * F.log1p(squared_mahalanobis_distance(dimension))
            ).alias("band"),
        )
        .agg(
            F.count("*").alias("n"),
            *(F.expr(f"sum({moment}) AS {name}") for name, moment in moments.items()),
        )
    )
    whole_group = Window.partitionBy("group")
    missing = (
        support * F.sum("n").over(whole_group)
        - F.sum("n").over(whole_group.orderBy("band"))
        + F.col("n")
    )
    means = (
        bands.withColumn("share", F.least(missing / F.col("n"), F.lit(1.0)))
        .filter(F.col("share") > 0)
        .groupBy("group")
        .agg(
            *(
                F.expr(f"sum(share * {name}) / sum(share * n) AS {name}")
                for name in moments
            )
        )
    )
    # The inner part of a normal distribution has less variance than the whole, by this factor.
    consistency = support / chi_squared_cdf(
        chi_squared_quantile(support, dimension), dimension + 2
    )
    cells = (
        f"{consistency}D * (m{min(i, j)}_{max(i, j)} - m{i} * m{j}) + {(i == j) * min_spread[i] ** 2}D"
        for i, j in product(axes, axes)
    )
    return means.select(
        "group",
        F.array(*(f"m{i}" for i in axes)).alias("center"),
        F.inline(
            F.array(_invert_matrix(F.expr(f"array({', '.join(cells)})"), dimension))
        ),
    )


def fit_estimates(
    points: DataFrame, min_spread: Sequence[float], support: float, max_steps: int = 20
) -> DataFrame:
    """The robust estimate of every group, ready to be joined: `group`, `center`, `precision`, `log_det`.

    `points` has a non-null `group` and a `point`, an array of coordinates on the grid. The squares of `min_spread` are
    added to the variances, so that an estimate exists even where most points of a group coincide. The steps end once
    they gain less than `TOLERANCE` per group in the logarithm of the determinant.
    """
    estimates = checkpoint(_initialize_estimates(points, min_spread))
    previous = math.inf
    for _ in range(max_steps):
        joinable = broadcast_if_small(estimates, MAX_BROADCAST_GROUPS)
        estimates = checkpoint(
            _run_concentration_step(points, joinable, min_spread, support)
        )
        current = estimates.agg(F.avg("log_det")).first()[0]
        if current is None or previous - current < TOLERANCE:
            break
        previous = current
    return broadcast_if_small(estimates, MAX_BROADCAST_GROUPS)
