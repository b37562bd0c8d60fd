"""How visitors move between pages, and which pages that makes important."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.accesslog import utc_hour
from loglens.operators.traffic import accepted, readable_group, with_utc_time
from loglens.session import stored

#: Share of its importance that a page passes on.
PASSED_ON = 0.85
#: Steps that run as one job, before values are written.
STEPS = 8
#: What a page received in the last step and in those before it, newest first.
RECEIVED = ("now", "before1", "before2", "before3", "before4")


def page_views(lines: DataFrame) -> DataFrame:
    """Each client's distinct page views with a readable time: (ip, hour, utc, page)."""
    return (
        with_utc_time(accepted(lines, ip=1, time=4, url=6))
        .groupBy("ip", "utc", F.col("url").alias("page"))
        .agg(F.count(F.lit(1)).alias("hits"))
        .where(readable_group("utc"))
        .select("ip", utc_hour("utc").alias("hour"), "utc", "page")
    )


def page_moves(views: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Moves between two pages: (source, target, moves).

    A move is two neighbouring views of a client, less than ``gap_minutes``
    (at most an hour) apart, of different pages.  Each hour of a client is
    ordered on its own, and only the first and last views of its hours are
    then compared, so a client with much of all traffic is not one task's work.
    """
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))
    view = F.struct("utc", "page")
    within = Window.partitionBy("ip", "hour").orderBy("utc", "page")
    inside = views.select(F.lag(view).over(within).alias("before"), view.alias("after"))
    ends = views.groupBy("ip", "hour").agg(F.min(view).alias("first"), F.max(view).alias("last"))
    by_hour = Window.partitionBy("ip").orderBy("hour")
    between = ends.select(F.lag("last").over(by_hour).alias("before"), F.col("first").alias("after"))
    return (
        inside.unionByName(between)
        .where((F.col("after.utc") - F.col("before.utc") < gap) & (F.col("after.page") != F.col("before.page")))
        .groupBy(F.col("before.page").alias("source"), F.col("after.page").alias("target"))
        .agg(F.count(F.lit(1)).alias("moves"))
    )


def _passed_on(links: DataFrame, received: DataFrame) -> DataFrame:
    """One step: what each page receives when every page holds 1 and what it received before.

    A page's link to itself passes nothing on but what it received in earlier steps.
    """
    own = F.col("source") == F.col("target")
    earlier = [F.sum(F.when(own, F.col(at))).alias(later) for at, later in zip(RECEIVED, RECEIVED[1:])]
    return (
        links.join(received.withColumnRenamed("page", "source"), "source")
        .groupBy(F.col("target").alias("page"))
        .agg(F.sum(F.col("share") * (1 + F.col("now"))).alias("now"), *earlier)
    )


def _best_mix(changes: np.ndarray) -> np.ndarray:
    """Weights, 1 in all, with which the changes of the last steps cancel out best.

    ``changes`` holds the sums of products of every two of them.
    """
    basis = np.vstack([-np.ones(len(changes) - 1), np.eye(len(changes) - 1)])
    found = np.linalg.lstsq(basis.T @ changes @ basis, -basis.T @ changes[:, 0], rcond=1e-12)[0]
    return np.eye(len(changes))[0] + basis @ found


def page_importance(lines: DataFrame, tolerance: float = 1e-10) -> DataFrame:
    """Each page's share of importance: (page, importance), summing to 1.

    A page passes 85 % of its importance on along the moves that leave it, in
    proportion; the rest, and all that pages without moves would pass on, goes
    to all pages alike.  That shared part is the same for every page, so it is
    set to 1 while the rest is repeated until it is off by less than
    ``tolerance`` of the whole; dividing by the sum then gives the shares.

    Steps alone close in slowly, above all between loosely linked pages.  So
    after every ``STEPS`` of them the last few results are mixed such that their
    changes cancel out (reduced rank extrapolation), unless that is no better.
    """
    views = stored(page_views(lines), "page_views")
    moves = stored(page_moves(views), "page_moves")
    # Numbers are shorter to send in every step than URLs.
    pages = stored(views.select("page").distinct().withColumn("number", F.monotonically_increasing_id()), "pages")
    leaving = moves.groupBy("source").agg(F.sum("moves").alias("leaving"))
    numbered = (
        moves.join(leaving, "source")
        .join(pages.select(F.col("page").alias("source"), F.col("number").alias("from")), "source")
        .join(pages.select(F.col("page").alias("target"), F.col("number").alias("to")), "target")
        .select(F.col("from").alias("source"), F.col("to").alias("target"), (F.col("moves") / F.col("leaving") * PASSED_ON).alias("share"))
    )
    itself = pages.select(F.col("number").alias("source"), F.col("number").alias("target"), F.lit(0.0).alias("share"))
    links = stored(numbered.unionByName(itself), "page_links")
    nothing = [F.lit(0.0).alias(at) for at in RECEIVED[1:]]
    received = pages.select(F.col("number").alias("page"), F.lit(0.0).alias("now"), *nothing)
    changes = [F.col(at) - F.col(earlier) for at, earlier in zip(RECEIVED, RECEIVED[1:])]
    left, total = 1.0, 1.0
    # What is still to come is at most PASSED_ON / (1 - PASSED_ON) of the last change.
    while left * PASSED_ON / (1 - PASSED_ON) >= tolerance * total:
        after = received
        for _ in range(STEPS):
            after = _passed_on(links, after)
        after = stored(after, "page_values")
        products = after.agg(*[F.sum(a * b) for a in changes for b in changes]).first()
        if products[0] is None:
            break
        weights = [float(w) for w in _best_mix(np.array(products, dtype=float).reshape(len(changes), -1))]
        mixed = sum(w * F.col(at) for w, at in zip(weights, RECEIVED))
        plain, best, *totals = after.agg(
            F.sum(F.abs(changes[0])), F.sum(F.abs(sum(w * c for w, c in zip(weights, changes)))), F.sum(1 + F.col("now")), F.sum(1 + mixed)
        ).first()
        left, total, now = (best, totals[1], mixed) if best < plain else (plain, totals[0], F.col("now"))
        received = after.select("page", now.alias("now"), *nothing)
    return pages.join(received.withColumnRenamed("page", "number"), "number").select(
        "page", ((1 + F.col("now")) / total).alias("importance")
    )
