"""Turning points of time series: the straight pieces that describe each series best."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.operators.trend import trend_fit

#: Fewest points of a piece.
LEAST_POINTS = 12
#: What a further piece costs, as a multiple of ln(n) times the mean squared residual of a single line.
PIECE_COST = 3.0
#: Divisions whose costs differ by less than this part of a single line's cost count as equally good.
TIE = 1e-9


def piece_starts(x: np.ndarray, y: np.ndarray, least: int = LEAST_POINTS, piece_cost: float = PIECE_COST) -> list[int]:
    """Where the pieces of the cheapest division start, for points in order of ``x``.

    Works from the end: the best division from point ``i`` on is a first piece plus the
    best division of what follows. Of equally good divisions the one with the fewest
    pieces is taken, then the one with the earliest first break.
    """
    n = len(x)
    if n < 2 * least:
        return [0]
    x = (x - x.mean()) / max(np.ptp(x), 1.0)
    scale = np.abs(y).max()
    y = y - y.mean()
    y = y - x * (x @ y) / (x @ x)  # taking one line from all points changes no residual of any piece
    single = float(y @ y)
    if single <= n * (1e-12 * scale) ** 2:
        return [0]
    sums = np.zeros((5, n + 1))
    np.cumsum([x, y, x * x, x * y, y * y], axis=1, out=sums[:, 1:])
    cost, pieces, ends = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    further = piece_cost * np.log(n) * single / n
    cost[n] = -further  # the first piece is free
    for i in range(n - least, -1, -1):
        end = np.arange(i + least, n + 1)
        sx, sy, sxx, sxy, syy = sums[:, end] - sums[:, [i]]
        m = end - i
        spread = sxx - sx * sx / m
        residual = np.maximum(syy - sy * sy / m - (sxy - sx * sy / m) ** 2 / spread, 0)
        total = residual + further + cost[end]
        good = end[total <= total.min() + TIE * single]
        best = good[np.argmin(pieces[good])]
        cost[i], pieces[i], ends[i] = total[best - i - least], pieces[best] + 1, best
    starts = [0]
    while ends[starts[-1]] < n:
        starts.append(int(ends[starts[-1]]))
    return starts


def trend_breaks(series: DataFrame, by: Sequence[str], label: str = "month", x: str = "x", y: str = "value") -> DataFrame:
    """The straight pieces of each series: ``by..., piece, first_month, last_month, points, slope, intercept``.

    Each series of ``by`` has one point per ``label``, in whose order it is divided. Every
    piece has its own least-squares line and at least 12 points; series with fewer than
    24 points are one piece. Points with a null value are skipped, and a
    series without points gives no rows. A series is as long as the calendar, so
    one task holds it easily.
    """
    points = series.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(*by, label, x, y)

    def numbered(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(x, ignore_index=True)
        starts = piece_starts(rows[x].to_numpy("f8"), rows[y].to_numpy("f8"))
        return rows.assign(piece=np.searchsorted(starts, np.arange(len(rows)), "right").astype("i4"))

    pieces = points.groupBy(*by).applyInPandas(numbered, points.withColumn("piece", F.lit(0)).schema)
    keys = [*by, "piece"]
    spans = pieces.groupBy(*keys).agg(F.min(label).alias("first_month"), F.max(label).alias("last_month"))
    lines = trend_fit(pieces, x, y, keys).withColumnRenamed("n", "points")
    return spans.join(lines, keys).select(*keys, "first_month", "last_month", "points", "slope", "intercept")
