"""Least-squares trend lines, confidence bands of the mean, term shares and coverage.

A fit is an aggregation (``regr_*``) over a small series, grouped by any key
columns, so one job can fit every domain and metric at once. Bands are
generated from the one-row-per-group fit with ``explode(sequence(...))``, never
with a join to a grid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.functions.columns import year_start_day
from corpuslens.functions.stats import t_quantile_975

GRID_POINTS = 100


def _fit_exprs(x: str, y: str) -> dict[str, Column]:
    """The aggregates behind a least-squares fit of y on x, by output name."""
    xs, ys = F.col(x), F.col(y)
    return {
        "n": F.regr_count(ys, xs),
        "_slope": F.regr_slope(ys, xs),
        "_intercept": F.regr_intercept(ys, xs),
        "avg_x": F.regr_avgx(ys, xs),
        "sxx": F.regr_sxx(ys, xs),
        "sxy": F.regr_sxy(ys, xs),
        "syy": F.regr_syy(ys, xs),
        "x_min": F.min(F.when(ys.isNotNull(), xs)),
        "x_max": F.max(F.when(ys.isNotNull(), xs)),
    }


def _fit_aggregates(x: str, y: str) -> list[Column]:
    return [c.alias(name) for name, c in _fit_exprs(x, y).items()]


def _finish_fit(stats: DataFrame) -> DataFrame:
    """Apply the null rules: slope and intercept need two points."""
    ok = F.col("n") >= 2
    return (
        stats.withColumn("slope", F.when(ok, F.col("_slope")))
        .withColumn("intercept", F.when(ok, F.col("_intercept")))
        .drop("_slope", "_intercept")
    )


def fit_stats(series: DataFrame, x: str = "x", y: str = "value", by: Sequence[str] = ()) -> DataFrame:
    """One row per group with n, slope, intercept and the sums the band needs."""
    grouped = series.groupBy(*by) if by else series.groupBy()
    return _finish_fit(grouped.agg(*_fit_aggregates(x, y)))


def fitted_and_band(x: Column) -> tuple[Column, Column, Column]:
    """fitted, lower, upper at x, over columns produced by :func:`fit_stats`.

    s2 = max(Syy - slope * Sxy, 0) / (n - 2) and
    half = t(0.975, n - 2) * sqrt(s2 * (1/n + (x - mean_x)^2 / Sxx)):
    the band of the mean, null when n < 3.
    """
    n = F.col("n")
    fitted = F.when(n >= 2, F.col("intercept") + F.col("slope") * x)
    s2 = F.greatest(F.col("syy") - F.col("slope") * F.col("sxy"), F.lit(0.0)) / (n - 2)
    half = t_quantile_975(n - 2) * F.sqrt(s2 * (F.lit(1.0) / n + F.pow(x - F.col("avg_x"), 2) / F.col("sxx")))
    half = F.when(n >= 3, half)
    return fitted, fitted - half, fitted + half


def trend_fit(series: DataFrame, x: str = "x", y: str = "value", by: Sequence[str] = ()) -> DataFrame:
    """(by..., n, slope, intercept): ordinary least squares of y on x, with intercept.

    Points with a null y are skipped. With no groups an empty series still gives
    one row with n = 0.
    """
    return fit_stats(series, x, y, by).select(*by, F.col("n").cast("long"), "slope", "intercept")


def trend_band(series: DataFrame, x: str = "x", y: str = "value", by: Sequence[str] = (),
               points: int = GRID_POINTS) -> DataFrame:
    """(by..., i, x, fitted, lower, upper) at evenly spaced points from the first to the last x."""
    stats = fit_stats(series, x, y, by).where(F.col("n") >= 1)
    last = max(points - 1, 1)
    grid = stats.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))).withColumn(
        "x", F.col("x_min") + F.col("i") * (F.col("x_max") - F.col("x_min")) / F.lit(float(last))
    )
    fitted, lower, upper = fitted_and_band(F.col("x"))
    return grid.select(
        *by, F.col("i").cast("int").alias("i"), F.col("x").cast("double").alias("x"),
        fitted.alias("fitted"), lower.alias("lower"), upper.alias("upper"),
    )


def series_with_band(series: DataFrame, label: str = "month", x: str = "x", y: str = "value",
                     points: int = GRID_POINTS, by: Sequence[str] = ()) -> DataFrame:
    """A monthly series and its fit as the chart draws it.

    Rows of kind 'month' carry the series with fitted value and band at their x;
    rows of kind 'grid' carry the evenly spaced points. An empty series gives no
    rows. The fit statistics reach the month rows through a window over the
    series, which is already aggregated (one row per month), so no join is needed.
    """
    w = Window.partitionBy(*by)
    with_stats = series.withColumns({name: c.over(w) for name, c in _fit_exprs(x, y).items()})
    with_stats = _finish_fit(with_stats).where(F.col("n") >= 1)
    fitted, lower, upper = fitted_and_band(F.col(x))
    months = with_stats.select(
        *by, F.lit("month").alias("kind"), F.lit(None).cast("int").alias("i"), F.col(label).alias("month"),
        F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("value"),
        fitted.alias("fitted"), lower.alias("lower"), upper.alias("upper"),
    )
    band = trend_band(series, x, y, by, points)
    grid = band.select(
        *by, F.lit("grid").alias("kind"), "i", F.lit(None).cast("string").alias("month"), "x",
        F.lit(None).cast("double").alias("value"), "fitted", "lower", "upper",
    )
    return months.unionByName(grid)


def term_share(top: DataFrame, term: str = "word", labelled: int = 6, max_unmerged: int = 7) -> DataFrame:
    """Each listed term's percentage of the listed total, ranked and labelled.

    rank orders by count descending, then term descending. label is the term
    when the list has at most ``max_unmerged`` rows or rank <= ``labelled``, and
    'Other' otherwise; terms under 'Other' stay separate rows. The input is a
    top-N list, so the window over it is small.
    """
    w_all = Window.partitionBy()
    w_rank = Window.orderBy(F.desc("count"), F.desc("term"))
    df = top.select(F.col(term).alias("term"), F.col("count").cast("long").alias("count"))
    df = (
        df.withColumn("total", F.sum("count").over(w_all))
        .withColumn("rows", F.count("*").over(w_all))
        .withColumn("rank", F.row_number().over(w_rank).cast("int"))
    )
    return df.select(
        "term", "count",
        (F.lit(100.0) * F.try_divide(F.col("count").cast("double"), F.col("total").cast("double"))).alias("percent"),
        "rank",
        F.when((F.col("rows") <= max_unmerged) | (F.col("rank") <= labelled), F.col("term"))
        .otherwise(F.lit("Other")).alias("label"),
    ).orderBy("rank")


def _requested_terms(spark, terms: Sequence[str]) -> DataFrame:
    distinct = sorted({t for t in (terms or []) if t is not None})
    return spark.createDataFrame([(t,) for t in distinct], "term string")


def term_coverage(trend: DataFrame, terms: Sequence[str], term: str = "word") -> DataFrame:
    """Per distinct requested term: found, the peak yearly count and the number of years.

    Trend rows whose year is not a four-digit year are dropped first.
    """
    valid = trend.where(F.col("year").rlike(r"^[0-9]{4}$") & F.try_to_date(F.col("year"), "yyyy").isNotNull())
    per_term = valid.groupBy(F.col(term).alias("term")).agg(
        F.max("count").alias("peak"), F.count("*").alias("years")
    )
    requested = _requested_terms(trend.sparkSession, terms)
    return (
        requested.join(per_term, "term", "left")
        .select(
            "term", F.col("peak").isNotNull().alias("found"), F.col("peak").cast("long").alias("peak"),
            F.coalesce(F.col("years"), F.lit(0)).cast("long").alias("years"),
        )
        .orderBy("term")
    )


def term_trend_report(trend: DataFrame, terms: Sequence[str], term: str = "word") -> DataFrame:
    """Trend rows with found and peak per term, plus one row per requested term never found."""
    requested = _requested_terms(trend.sparkSession, terms)
    rows = trend.select(F.col(term).alias("term"), "year", F.col("count").cast("long").alias("count"))
    w = Window.partitionBy("term")
    found = (
        rows.where(F.col("year").rlike(r"^[0-9]{4}$"))
        .withColumn("peak", F.max("count").over(w))
        .withColumn("found", F.lit(True))
    )
    missing = requested.join(found.select("term").distinct(), "term", "left_anti").select(
        "term", F.lit(None).cast("string").alias("year"), F.lit(None).cast("long").alias("count"),
        F.lit(False).alias("found"), F.lit(None).cast("long").alias("peak"),
    )
    return found.select("term", "year", "count", "found", "peak").unionByName(missing).orderBy("term", "year")


def term_trend_fit(trend: DataFrame, terms: Sequence[str], term: str = "word") -> DataFrame:
    """Per requested term: least-squares line of yearly paper counts on the day number of January 1."""
    points = trend.select(F.col(term).alias("term"), year_start_day("year").alias("x"),
                          F.col("count").cast("double").alias("value")).where(F.col("x").isNotNull())
    fits = trend_fit(points, "x", "value", ["term"])
    requested = _requested_terms(trend.sparkSession, terms)
    return (
        requested.join(fits, "term", "left")
        .select("term", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "slope", "intercept")
        .orderBy("term")
    )
