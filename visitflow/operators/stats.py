"""Distributions and statistics as grouped aggregations.

Every operator takes an optional list of grouping columns ``by``; with no grouping the
per-group statistics are a single row consumed through scalar subqueries. Values are first
reduced to ``(group, value, count)`` rows where that keeps the work exact, so the shuffled
data is bounded by the number of distinct values rather than by the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.operators.quantiles import exact_quantiles

QUARTILES = [0.25, 0.5, 0.75]


def melt(df: DataFrame, by: Sequence[str], metrics: Sequence[str], value: str = "value") -> DataFrame:
    """Long form ``(by..., metric, value)``; metric values are cast to double."""
    return df.select(*by, *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        list(by), list(metrics), "metric", value
    )


def _attach(df: DataFrame, stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Attach per-group statistics (one row per group) to ``df``.

    Grouped statistics are joined on the group keys; with no grouping the single row is
    read through scalar subqueries instead of a join.
    """
    if by:
        return df.join(stats, list(by))
    row = stats.select(F.struct(*stats.columns).alias("s")).scalar()
    return df.withColumns({c: row[c] for c in stats.columns})


def describe(df: DataFrame, metrics: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Count, mean, sample std, min, linearly interpolated quartiles and max per metric."""
    long = melt(df, by, metrics).filter(F.col("value").isNotNull())
    q = F.percentile("value", QUARTILES)
    out = long.groupBy(*by, "metric").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        q.alias("_q"),
        F.max("value").alias("max"),
    )
    return out.select(
        *by, "metric", "n", "mean", "std", "min",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"),
        "max",
    )


def value_counts(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., value, cnt)`` for the non-null values of ``value``."""
    return (
        df.select(*by, F.col(value).cast("double").alias("value"))
        .filter(F.col("value").isNotNull())
        .groupBy(*by, "value")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def box_stats(df: DataFrame, metrics: Sequence[str], by: Sequence[str] = (), k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (furthest values inside the k*IQR fences) and outlier counts."""
    keys = [*by, "metric"]
    long = melt(df, by, metrics).filter(F.col("value").isNotNull())
    vc = long.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("cnt"))
    quart = exact_quantiles(vc, keys, QUARTILES).select(
        *keys,
        F.col("quantiles")[0].alias("q1"),
        F.col("quantiles")[1].alias("median"),
        F.col("quantiles")[2].alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    lo, hi = F.col("q1") - k * iqr, F.col("q3") + k * iqr
    joined = vc.join(quart, keys)
    return joined.groupBy(*keys, "q1", "median", "q3").agg(
        F.min(F.when(F.col("value") >= lo, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= hi, F.col("value"))).alias("upper_whisker"),
        F.coalesce(
            F.sum(F.when((F.col("value") < lo) | (F.col("value") > hi), F.col("cnt"))), F.lit(0)
        ).cast("long").alias("outliers"),
    )


def _bin_of(v: Column, lo: Column, w: Column, bins: Column) -> Column:
    """Bin 1..bins of ``v`` for edges ``lo + (b-1)*w``; the last bin holds the maximum.

    The floor estimate is corrected against the edges as they are reported, so a value
    lying exactly on an edge always lands in the bin whose lower edge it equals.
    """
    b0 = F.least(F.greatest(F.floor((v - lo) / w).cast("long") + 1, F.lit(1)), bins.cast("long"))
    down = F.when((b0 > 1) & (v < lo + (b0 - 1) * w), b0 - 1).otherwise(b0)
    return F.when((down < bins) & (v >= lo + down * w), down + 1).otherwise(down).cast("int")


def histogram(
    df: DataFrame,
    value: str,
    bins: int | Column,
    by: Sequence[str] = (),
    bin_by: Sequence[str] | None = None,
) -> DataFrame:
    """Equal-width histogram over [min, max] with ``bins`` bins, empty bins included.

    ``bins`` may be a column expression over the grouping keys. ``bin_by`` (default
    ``by``) are the keys that share one set of edges: ``by=("weekday",), bin_by=()`` gives
    per-weekday counts on edges common to all weekdays. A constant input uses
    ``value - 0.5 .. value + 0.5``. Output: ``by..., bin, lower, upper, count``.
    """
    bin_by = list(by) if bin_by is None else list(bin_by)
    by = list(by)
    # Rows shrink to (group, value, count) before anything is joined, so a group holding
    # most rows never sends them through a join, only its distinct values.
    vals = value_counts(df, value, by).withColumnRenamed("value", "_v")
    nb = F.lit(bins) if isinstance(bins, int) else bins
    rng = vals.groupBy(*bin_by).agg(F.min("_v").alias("_mn"), F.max("_v").alias("_mx"))
    rng = rng.select(
        *bin_by,
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
    )
    rng = rng.withColumn("_nb", nb.cast("int")).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.col("_nb"))
    # An input without values has no range and gives no bins.
    rng = rng.select(*bin_by, "_lo", "_w", "_nb").filter(F.col("_lo").isNotNull())
    counted = (
        _attach(vals, rng, bin_by)
        .select(*by, "cnt", _bin_of(F.col("_v"), F.col("_lo"), F.col("_w"), F.col("_nb")).alias("bin"))
        .groupBy(*by, "bin")
        .agg(F.sum("cnt").alias("count"))
    )
    # The grid: every group present, every bin of its edge set.
    groups = vals.select(*by).distinct() if by else None
    if by:
        grid = _attach(groups, rng, bin_by)
    else:
        grid = rng
    grid = grid.select(*by, "_lo", "_w", F.explode(F.sequence(F.lit(1), F.col("_nb"))).alias("bin"))
    out = grid.join(counted, [*by, "bin"], "left")
    return out.select(
        *by,
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def kde(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    points: int = 200,
    rule: str = "scott",
    extend: float = 0.0,
) -> DataFrame:
    """Gaussian kernel density of ``value`` on ``points`` evenly spaced points per group.

    ``rule="scott"``: h = s * n^(-1/5). ``rule="silverman"``:
    h = 1.059 * min(s, IQR/1.349) * n^(-1/5), with linearly interpolated quartiles. The grid
    runs from ``min - extend*h`` to ``max + extend*h``. Groups with n < 2 or h = 0 give no
    rows. The sum runs over distinct values weighted by their counts, and each value only
    visits the grid points within 40 bandwidths (beyond that its term is exactly 0.0 in
    double precision). Output: ``by..., point, x, density, bandwidth, n, mean, q1, median, q3``.
    """
    by = list(by)
    vc = value_counts(df, value, by)
    stats = vc.groupBy(*by).agg(
        F.sum("cnt").cast("long").alias("n"),
        (F.sum(F.col("value") * F.col("cnt")) / F.sum("cnt")).alias("_mean_vc"),
        F.min("value").alias("_mn"),
        F.max("value").alias("_mx"),
        F.percentile("value", QUARTILES, F.col("cnt")).alias("_q"),
    )
    # Sample standard deviation and mean from a second, exact pass over the rows keeps
    # the numerics identical to a plain aggregate.
    moments = (
        df.select(*by, F.col(value).cast("double").alias("_v"))
        .filter(F.col("_v").isNotNull())
        .groupBy(*by)
        .agg(F.avg("_v").alias("mean"), F.stddev_samp("_v").alias("_s"))
    )
    stats = stats.join(moments, by) if by else _attach(stats, moments, ())
    n_pow = F.pow(F.col("n").cast("double"), F.lit(-0.2))
    if rule == "scott":
        h = F.col("_s") * n_pow
    elif rule == "silverman":
        spread = F.least(F.col("_s"), (F.col("_q")[2] - F.col("_q")[0]) / 1.349)
        h = F.lit(1.059) * spread * n_pow
    else:
        raise ValueError(f"unknown bandwidth rule {rule!r}")
    stats = stats.withColumn("bandwidth", h).filter(
        # Rounding can leave equal values a tiny deviation: only different ones have a density.
        (F.col("n") >= 2) & (F.col("bandwidth") > 0) & (F.col("_mn") < F.col("_mx"))
    )
    stats = stats.withColumns(
        {
            "_glo": F.col("_mn") - extend * F.col("bandwidth"),
            "_ghi": F.col("_mx") + extend * F.col("bandwidth"),
        }
    ).withColumn("_step", (F.col("_ghi") - F.col("_glo")) / (points - 1))
    stats = stats.select(
        *by, "n", "mean", "bandwidth", "_glo", "_step",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
    )
    joined = _attach(vc, stats, by) if by else _attach(vc, stats, ())
    reach = 40.0 * F.col("bandwidth")
    first = F.greatest(F.lit(0), F.floor((F.col("value") - reach - F.col("_glo")) / F.col("_step")).cast("int"))
    last = F.least(F.lit(points - 1), F.ceil((F.col("value") + reach - F.col("_glo")) / F.col("_step")).cast("int"))
    # A zero step (one distinct value) cannot happen: h > 0 needs a spread.
    terms = joined.filter(first <= last).select(
        *by, "value", "cnt", "bandwidth", "_glo", "_step",
        F.explode(F.sequence(first, last)).alias("point"),
    )
    x = F.col("_glo") + F.col("point") * F.col("_step")
    z = (x - F.col("value")) / F.col("bandwidth")
    sums = terms.groupBy(*by, "point").agg(F.sum(F.col("cnt") * F.exp(-0.5 * z * z)).alias("_k"))
    grid = stats.select(
        *by, "n", "mean", "bandwidth", "_glo", "_step", "q1", "median", "q3",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
    )
    out = grid.join(sums, [*by, "point"], "left")
    norm = F.col("n") * F.col("bandwidth") * math.sqrt(2 * math.pi)
    return out.select(
        *by,
        F.col("point").cast("int").alias("point"),
        (F.col("_glo") + F.col("point") * F.col("_step")).alias("x"),
        (F.coalesce(F.col("_k"), F.lit(0.0)) / norm).alias("density"),
        "bandwidth",
        "n",
        "mean",
        "q1",
        "median",
        "q3",
    )


def _varies(x: Column, y: Column) -> Column:
    """Does ``x`` take different values among complete pairs?

    Sums of squares do not tell: rounding can leave equal values a tiny one.
    """
    own = F.when(y.isNotNull(), x)
    return F.coalesce(F.min(own) < F.max(own), F.lit(False))


def pearson_matrix(
    df: DataFrame,
    metrics: Sequence[str],
    by: Sequence[str] = (),
    undefined: float | None = None,
) -> DataFrame:
    """Pearson correlation for every ordered pair of ``metrics``, nulls dropped pair by pair.

    A cell is undefined with fewer than two complete pairs or a constant side; it then
    holds ``undefined`` (null by default), the diagonal included. Computed from centred
    co-moments (``regr_sxy`` etc.), which never divide by zero. One aggregation pass.
    """
    by = list(by)
    aggs = []
    names = list(metrics)
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            if j < i:
                continue
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            aggs += [
                F.regr_count(y, x).alias(f"n_{i}_{j}"),
                F.regr_sxy(y, x).alias(f"sxy_{i}_{j}"),
                F.regr_sxx(y, x).alias(f"sxx_{i}_{j}"),
                F.regr_syy(y, x).alias(f"syy_{i}_{j}"),
                (_varies(x, y) & _varies(y, x)).alias(f"varies_{i}_{j}"),
            ]
    agg = df.groupBy(*by).agg(*aggs)
    cells = []
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            lo, hi = min(i, j), max(i, j)
            n, sxy = F.col(f"n_{lo}_{hi}"), F.col(f"sxy_{lo}_{hi}")
            sxx, syy = F.col(f"sxx_{lo}_{hi}"), F.col(f"syy_{lo}_{hi}")
            defined = (n >= 2) & F.col(f"varies_{lo}_{hi}") & (sxx > 0) & (syy > 0)
            r = F.lit(1.0) if i == j else sxy / F.sqrt(sxx * syy)
            value = F.when(defined, r).otherwise(F.lit(undefined).cast("double"))
            cells.append(F.struct(F.lit(a).alias("row_metric"), F.lit(b).alias("col_metric"), value.alias("r")))
    return agg.select(*by, F.explode(F.array(*cells)).alias("_c")).select(*by, "_c.*")


def ols_trend(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Least-squares line ``y = intercept + slope * x`` per group over complete pairs.

    slope and intercept are null when n < 2 or x is constant; r2 is also null when y is
    constant. Output: ``by..., n, slope, intercept, r2``.
    """
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    agg = df.groupBy(*by).agg(
        F.regr_count(yc, xc).alias("n"),
        F.regr_sxy(yc, xc).alias("_sxy"),
        F.regr_sxx(yc, xc).alias("_sxx"),
        F.regr_syy(yc, xc).alias("_syy"),
        F.regr_avgx(yc, xc).alias("_mx"),
        F.regr_avgy(yc, xc).alias("_my"),
        _varies(xc, yc).alias("_x_varies"),
        _varies(yc, xc).alias("_y_varies"),
    )
    fit = (F.col("n") >= 2) & F.col("_x_varies") & (F.col("_sxx") > 0)
    slope = F.when(fit, F.col("_sxy") / F.col("_sxx"))
    return agg.select(
        *by,
        F.col("n").cast("long").alias("n"),
        slope.alias("slope"),
        F.when(fit, F.col("_my") - F.col("_sxy") / F.col("_sxx") * F.col("_mx")).alias("intercept"),
        F.when(fit & F.col("_y_varies") & (F.col("_syy") > 0), F.col("_sxy") * F.col("_sxy") / (F.col("_sxx") * F.col("_syy"))).alias("r2"),
    )


def ols_fitted(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """The input rows with ``fitted``, the value of their group's least-squares line at x."""
    trend = ols_trend(df, x, y, by).select(*by, "slope", "intercept")
    return _attach(df, trend, by).withColumn(
        "fitted", F.col("intercept") + F.col("slope") * F.col(x).cast("double")
    ).drop("slope", "intercept")
