"""Exact and binned areas under the ROC and precision-recall curves.

Documents with equal score form one point.  Walking distinct scores from high
to low, each point has cumulative true positives ``tp`` and false positives
``fp``; the areas are trapezoid sums over those points, the ROC curve running
from (0, 0) and the PR curve starting at recall 0 with the precision of the
first point.

A window ordered by score with no partition key would put every point in one
task.  Instead the points (one row per distinct score, after a map-side
combined aggregation) are cut into score ranges at approximate quantiles;
running sums are taken inside each range and shifted by the totals of the
ranges above it, which form a table of at most a few thousand rows.  A single
score value shared by a third of all documents is still one row.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polarix.sources.workspace import landed

SCORE = "score"
POS = "pos"
NEG = "neg"


def rounded(col: str | Column, places: int = 6) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, places)


def score_points(scored: DataFrame, score: str | Column, label: str = "label", keys=()) -> DataFrame:
    """One row per (keys, distinct score): positives ``pos`` and negatives ``neg``."""
    s = F.col(score) if isinstance(score, str) else score
    positive = (F.col(label) == F.lit(1.0)).cast("bigint")
    return scored.groupBy(*keys, s.alias(SCORE)).agg(
        F.sum(positive).alias(POS), F.sum(F.lit(1) - positive).alias(NEG)
    )


def landed_points(scored: DataFrame, score: str | Column, label: str = "label", keys=()) -> DataFrame:
    """The score points, written once, so that the passes over them never score a document again."""
    return landed(score_points(scored, score, label, keys), "score-points")


# Score points one task may take in a single range; above that, ranges split them.
POINTS_PER_RANGE = 2_000_000
# Largest (keys, range) offsets table that is broadcast to every task.
BROADCAST_OFFSET_ROWS = 1_000_000


def _cuts(points: DataFrame, ranges: int | None) -> list[float]:
    """Score cuts between ranges, from approximate quantiles of the distinct scores.

    Unless the caller fixes the number of ranges, the points are counted first
    (a cheap pass) and get one range per ``POINTS_PER_RANGE``; quantiles are
    only computed when more than one range is needed.
    """
    wanted = max(1, ranges) if ranges else max(1, min(-(-points.count() // POINTS_PER_RANGE), 65536))
    if wanted == 1:
        return []
    probs = [i / wanted for i in range(1, wanted)]
    cuts = points.agg(F.percentile_approx(SCORE, probs, max(10000, 10 * wanted)).alias("c")).first()["c"]
    return sorted({float(c) for c in (cuts or []) if c is not None})


def cumulative(points: DataFrame, keys=(), ranges: int | None = None) -> DataFrame:
    """Add cumulative ``tp``/``fp`` (scores at least this one) and per-key ``P``/``Nn``.

    Ranges come from approximate quantiles of the distinct scores, so each range
    holds about the same number of points whatever the score distribution.
    """
    keys = list(keys)
    cuts = _cuts(points, ranges)
    if cuts:
        splits = [float("-inf")] + cuts + [float("inf")]
        bucketed = Bucketizer(splits=splits, inputCol=SCORE, outputCol="_b", handleInvalid="keep").transform(points)
        # Range 0 holds the highest scores.
        ranged = bucketed.withColumn("rng", (F.lit(len(splits) - 1) - F.col("_b")).cast("int")).drop("_b")
    else:
        ranged = points.withColumn("rng", F.lit(0))

    totals = ranged.groupBy(*keys, "rng").agg(F.sum(POS).alias("rp"), F.sum(NEG).alias("rn"))
    above = Window.partitionBy(*keys).orderBy("rng").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = totals.select(
        *keys,
        "rng",
        F.coalesce(F.sum("rp").over(above), F.lit(0)).alias("op"),
        F.coalesce(F.sum("rn").over(above), F.lit(0)).alias("on"),
        F.sum("rp").over(whole).alias("P"),
        F.sum("rn").over(whole).alias("Nn"),
    )
    within = Window.partitionBy(*keys, "rng").orderBy(F.col(SCORE).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # The offsets table has one row per (keys, range).  Without keys it is at
    # most one row per range, so it is always broadcast; with keys it is counted
    # and broadcast only under a row bound, else joined by a shuffle on the keys
    # and range.  Either way the points stay the streamed side, so the running
    # sums below are partitioned by range rather than inheriting the single
    # partition of the offsets window.
    if keys and totals.count() > BROADCAST_OFFSET_ROWS:
        small = offsets.hint("merge")
    else:
        small = F.broadcast(offsets)
    # Null-safe on the keys: documents without a key value form a group of their own.
    r, o = ranged.alias("r"), small.alias("o")
    cond = [F.col(f"r.{k}").eqNullSafe(F.col(f"o.{k}")) for k in keys] + [F.col("r.rng") == F.col("o.rng")]
    joined = r.join(o, cond, "inner").select("r.*", "o.op", "o.on", "o.P", "o.Nn")
    return (
        joined
        .withColumn("tp", F.col("op") + F.sum(POS).over(within))
        .withColumn("fp", F.col("on") + F.sum(NEG).over(within))
        .drop("op", "on")
    )


def _area_terms(cum: DataFrame) -> DataFrame:
    div = F.try_divide
    tp, fp, P, N = F.col("tp"), F.col("fp"), F.col("P"), F.col("Nn")
    tp0, fp0 = tp - F.col(POS), fp - F.col(NEG)
    roc = div((fp - fp0) * (tp + tp0), 2.0 * N * P)
    precision = div(tp, tp + fp)
    precision0 = F.when(tp0 + fp0 == 0, precision).otherwise(div(tp0, tp0 + fp0))
    pr = div((tp - tp0) * (precision + precision0), 2.0 * P)
    return cum.withColumn("_roc", roc).withColumn("_pr", pr)


def _finish(value: Column, P: Column, N: Column) -> Column:
    """Single-class rules: no positive gives 0.0, no negative gives 1.0."""
    return F.when(P == 0, F.lit(0.0)).when(N == 0, F.lit(1.0)).otherwise(value)


def areas_from_points(points: DataFrame, keys=(), ranges: int | None = None) -> DataFrame:
    """Exact PR and ROC areas from score points: keys, pr, auc, docs, positives."""
    terms = _area_terms(cumulative(points, keys, ranges))
    agg = terms.groupBy(*keys).agg(
        F.sum("_pr").alias("_pr"),
        F.sum("_roc").alias("_roc"),
        F.first("P").alias("P"),
        F.first("Nn").alias("Nn"),
    )
    P, N = (F.coalesce(F.col(c), F.lit(0)) for c in ("P", "Nn"))  # no documents at all: zeros
    return agg.select(
        *keys,
        _finish(F.col("_pr"), P, N).alias("pr"),
        _finish(F.col("_roc"), P, N).alias("auc"),
        (P + N).alias("docs"),
        P.alias("positives"),
    )


def areas(scored: DataFrame, score: str | Column, label: str = "label", keys=(), ranges: int | None = None) -> DataFrame:
    """Exact PR and ROC areas of scored documents, optionally per group of ``keys``."""
    return areas_from_points(landed_points(scored, score, label, keys), keys, ranges)


def area_values(scored: DataFrame, score: str | Column, label: str = "label") -> tuple[float, float, int, int]:
    """(pr, auc, docs, positives) for a whole scored set; an empty set gives zeros."""
    points = score_points(scored, score, label).persist()
    try:
        row = areas_from_points(points).first()
    finally:
        points.unpersist()
    if row is None:
        return 0.0, 0.0, 0, 0
    return float(row["pr"]), float(row["auc"]), int(row["docs"]), int(row["positives"])


def roc_points(scored: DataFrame, score: str | Column, label: str = "label") -> DataFrame:
    """One ROC point per distinct score: threshold, tp, fp, tpr, fpr."""
    cum = cumulative(landed_points(scored, score, label))
    return cum.select(
        F.col(SCORE).alias("threshold"),
        "tp",
        "fp",
        F.try_divide(F.col("tp"), F.col("P")).alias("tpr"),
        F.try_divide(F.col("fp"), F.col("Nn")).alias("fpr"),
    )


def pr_points(scored: DataFrame, score: str | Column, label: str = "label") -> DataFrame:
    """One precision-recall point per distinct score: threshold, tp, fp, recall, precision."""
    cum = cumulative(landed_points(scored, score, label))
    return cum.select(
        F.col(SCORE).alias("threshold"),
        "tp",
        "fp",
        F.try_divide(F.col("tp"), F.col("P")).alias("recall"),
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
    )


def binned_areas(scored: DataFrame, score: str | Column, label: str = "label", num_bins: int = 1000) -> DataFrame:
    """PR and ROC areas from at most about ``num_bins`` points.

    Consecutive distinct scores (in descending order) are merged in runs of
    ``distinct // num_bins``; each run becomes one point at its highest score.
    With fewer than ``2 * num_bins`` distinct scores nothing is merged.  The
    run numbers come from the same distributed running count as the exact
    areas, so no single task sorts all scores.
    """
    points = landed_points(scored, score, label)
    distinct = points.count()
    grouping = distinct // num_bins if num_bins > 0 else 0
    ranges = max(1, -(-distinct // POINTS_PER_RANGE))
    if grouping < 2:
        return areas_from_points(points, ranges=ranges)
    ranked = cumulative(points.withColumn("_one", F.lit(1)), ranges=ranges)
    # The running count of distinct scores gives each point its 0-based rank.
    within = Window.partitionBy("rng").orderBy(F.col(SCORE).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = ranked.groupBy("rng").agg(F.count(F.lit(1)).alias("c"))
    before = Window.orderBy("rng").rowsBetween(Window.unboundedPreceding, -1)
    offsets = offsets.select("rng", F.coalesce(F.sum("c").over(before), F.lit(0)).alias("o"))
    ranked = ranked.join(F.broadcast(offsets), "rng").withColumn(
        "_rank", F.col("o") + F.sum("_one").over(within) - 1
    )
    bins = ranked.groupBy((F.col("_rank") / grouping).cast("bigint").alias("_bin")).agg(
        F.max(SCORE).alias(SCORE), F.sum(POS).alias(POS), F.sum(NEG).alias(NEG)
    )
    return areas_from_points(bins.drop("_bin"), ranges=1)
