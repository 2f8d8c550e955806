"""The minimum covariance determinant estimator (Rousseeuw and Van Driessen, 1999) for many cohorts at once.

A concentration step computes each point's distance from its cohort's estimate, then uses the mean and covariance of the
closest points as the next estimate. This is implemented as one aggregation: points are summed into narrow distance
bins, and the closest bins are combined, with a fractional weight for the last. Cohorts are never sorted or collected,
so one may hold most of the rows. The Cholesky factorisation is unrolled into column expressions, and everything runs
in the JVM.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    covar_pop,
    floor,
    inline,
    least,
    lit,
    log1p,
    percentile_approx,
    sqrt,
    struct,
)

from rillwork.session import default_settings, materialize

# Broadcast up to this many estimates (a few hundred bytes each). Above that, use a sort-merge join.
MAX_BROADCAST_ESTIMATES = 100_000

_BINS_PER_LOG_UNIT = 32
_IQR_PER_STDDEV = 1.349


def robust_distances(
    points_df: DataFrame,
    train_df: DataFrame,
    scale_floors: Sequence[float],
    support: float = 0.75,
    max_iterations: int = 30,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add ``distance``, each point's Mahalanobis distance under its cohort's estimate fitted on ``train_df``.

    Both inputs need an integer ``cohort`` and features ``x0``, ``x1``, etc. ``train_df`` is scanned in every iteration.
    Each estimate uses the ``support`` fraction of its cohort. ``scale_floors`` are standard deviations added to each
    feature to keep the covariance non-singular when most points tie. Fitting starts from both the classical estimate
    and a median/IQR estimate, and converges when no log-determinant changes by more than ``tolerance``; the result with
    the smaller determinant is used. Points whose cohort is missing from ``train_df`` get a null distance.
    """
    if not 0.5 <= support < 1 or min(scale_floors) <= 0:
        raise ValueError(
            "the support must be from 0.5 up to 1, and every floor positive"
        )
    size = len(scale_floors)
    estimates_df = materialize(
        _cholesky_factorise(_initial_estimates(train_df, size), scale_floors)
    )
    join_hint = (
        "broadcast" if estimates_df.count() <= MAX_BROADCAST_ESTIMATES else "merge"
    )
    for _ in range(max_iterations):
        scored_df = _with_squared_distance(
            train_df.join(estimates_df.hint(join_hint), "cohort"), size
        )
        # A shuffle join must split skewed cohorts, even though the aggregation then needs an extra shuffle.
        with default_settings(
            points_df.sparkSession,
            {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"},
        ):
            estimates_df = materialize(
                _cholesky_factorise(
                    _concentration_step(scored_df, size, support), scale_floors
                )
            )
        if estimates_df.filter(
            F.abs(col("log_det") - col("previous")) > tolerance
        ).isEmpty():
            break
    best_df = estimates_df.groupBy("cohort").agg(
        F.min(struct("log_det", "start", "center", "factor")).alias("best")
    )
    final_estimates_df = materialize(
        best_df.select("cohort", "best.center", "best.factor")
    )
    scored_df = _with_squared_distance(
        points_df.join(final_estimates_df.hint(join_hint), "cohort", "left"), size
    )
    return scored_df.select(*points_df.columns, sqrt("squared").alias("distance"))


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the power series of the incomplete gamma function."""
    shape, x = dof / 2, value / 2
    term_indices = range(int(value) + 100)
    return math.fsum(
        math.exp((shape + k) * math.log(x) - x - math.lgamma(shape + k + 1))
        for k in term_indices
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    lower, upper = 0.0, 100.0 + 10 * dof
    while upper - lower > 1e-9:
        middle = (lower + upper) / 2
        lower, upper = (
            (middle, upper)
            if chi_square_cdf(middle, dof) < probability
            else (lower, middle)
        )
    return upper


def _lower_triangle_indices(size: int) -> list[tuple[int, int]]:
    """Return the (row, column) indices of a matrix's lower triangle in column-major order."""
    return [
        (row, column) for column, row in combinations_with_replacement(range(size), 2)
    ]


def _initial_estimates(points_df: DataFrame, size: int) -> DataFrame:
    quartiles = [
        percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000) for i in range(size)
    ]
    stddevs = [(q[2] - q[0]) / _IQR_PER_STDDEV for q in quartiles]
    classical = struct(
        lit("classical").alias("start"),
        array(*(avg(f"x{i}") for i in range(size))).alias("center"),
        *(
            covar_pop(f"x{i}", f"x{j}").alias(f"c{i}_{j}")
            for i, j in _lower_triangle_indices(size)
        ),
    )
    coordinatewise = struct(
        lit("coordinatewise").alias("start"),
        array(*(q[1] for q in quartiles)).alias("center"),
        *(
            (stddevs[i] ** 2 if i == j else lit(0.0)).alias(f"c{i}_{j}")
            for i, j in _lower_triangle_indices(size)
        ),
    )
    estimates_df = points_df.groupBy("cohort").agg(
        array(classical, coordinatewise).alias("starts")
    )
    return estimates_df.select(
        "cohort", lit(math.inf).alias("previous"), inline("starts")
    )


def _cholesky_factorise(
    moments_df: DataFrame, scale_floors: Sequence[float]
) -> DataFrame:
    """Replace the covariance columns with their Cholesky ``factor`` and ``log_det``."""
    indices = _lower_triangle_indices(len(scale_floors))
    factor_exprs = []
    for i, j in indices:
        residual = " - ".join(
            [f"c{i}_{j}", *(f"l{i}_{k} * l{j}_{k}" for k in range(j))]
        )
        expr = (
            f"sqrt(greatest({residual}, 0) + {scale_floors[i] ** 2}d)"
            if i == j
            else f"({residual}) / l{j}_{j}"
        )
        factor_exprs.append(f"{expr} AS l{i}_{j}")
    return moments_df.selectExpr("*", *factor_exprs).selectExpr(
        "cohort",
        "start",
        "previous",
        "center",
        f"array({', '.join(f'l{i}_{j}' for i, j in indices)}) AS factor",
        f"2 * ({' + '.join(f'ln(l{i}_{i})' for i in range(len(scale_floors)))}) AS log_det",
    )


def _with_squared_distance(joined_df: DataFrame, size: int) -> DataFrame:
    """Add ``squared``, the squared Mahalanobis distance, computed by forward substitution."""
    flat_index = {
        cell: index for index, cell in enumerate(_lower_triangle_indices(size))
    }
    whitened_exprs = []
    for i in range(size):
        residual = " - ".join(
            [
                f"x{i}",
                f"center[{i}]",
                *(f"factor[{flat_index[i, k]}] * z{k}" for k in range(i)),
            ]
        )
        whitened_exprs.append(f"({residual}) / factor[{flat_index[i, i]}] AS z{i}")
    return joined_df.selectExpr(
        "*",
        *whitened_exprs,
        f"{' + '.join(f'z{i} * z{i}' for i in range(size))} AS squared",
    )


def _concentration_step(scored_df: DataFrame, size: int, support: float) -> DataFrame:
    group_cols = ["cohort", "start", "log_det"]
    terms = {"n": "1"} | {f"s{i}": f"x{i}" for i in range(size)}
    terms |= {f"s{i}_{j}": f"x{i} * x{j}" for i, j in _lower_triangle_indices(size)}
    grouped = scored_df.groupBy(
        *group_cols, floor(log1p("squared") * _BINS_PER_LOG_UNIT).alias("bin")
    )
    bins_df = grouped.agg(
        *(F.expr(f"sum({term}) AS {name}") for name, term in terms.items())
    )

    window = Window.partitionBy(*group_cols)
    n_remaining = support * F.sum("n").over(window) - (
        F.sum("n").over(window.orderBy("bin")) - col("n")
    )
    closest_df = bins_df.withColumn(
        "share", least(n_remaining / col("n"), lit(1.0))
    ).filter("share > 0")
    sums_df = closest_df.groupBy(*group_cols).agg(
        *(F.expr(f"sum(share * {name}) AS {name}") for name in terms)
    )

    # Consistency correction: the closest points underestimate the variance of a normal distribution by this factor.
    correction = support / chi_square_cdf(chi_square_quantile(support, size), size + 2)
    return sums_df.selectExpr(
        "cohort",
        "start",
        "log_det AS previous",
        f"array({', '.join(f's{i} / n' for i in range(size))}) AS center",
        *(
            f"{correction}d * (s{i}_{j} / n - s{i} / n * s{j} / n) AS c{i}_{j}"
            for i, j in _lower_triangle_indices(size)
        ),
    )
