"""Artists whose listeners overlap most, by an exact join of listener sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import stored

#: Artists of one listener that are paired in one place.
PIECE_ARTISTS = 1000
#: Listeners beyond which an artist's pairs are not counted in one place.
POPULAR_LISTENERS = 100_000
#: Pairs, repeats included, that one task counts.
PAIRS_PER_TASK = 2_000_000


def _baskets(heard: DataFrame, piece_artists: int) -> DataFrame:
    """What each user listens to: (user_id, piece, pieces, artists, listeners).

    ``listeners`` holds those of each of the ``artists``.  A very active
    listener's artists are dealt into several pieces.
    """
    listeners = heard.groupBy("artist_id").agg(F.count(F.lit(1)).alias("listeners"))
    active = (
        heard.groupBy("user_id")
        .agg(F.ceil(F.count(F.lit(1)) / piece_artists).cast("int").alias("pieces"))
        .where("pieces > 1")
    )
    pieces = F.coalesce("pieces", F.lit(1))
    dealt = heard.join(listeners, "artist_id").join(active, "user_id", "left")
    return (
        dealt.groupBy("user_id", F.pmod(F.xxhash64("artist_id"), pieces).cast("int").alias("piece"), pieces.alias("pieces"))
        .agg(F.collect_list(F.struct("artist_id", "listeners")).alias("held"))
        .select("user_id", "piece", "pieces", F.col("held.artist_id").alias("artists"), F.col("held.listeners").alias("listeners"))
    )


def _common_listeners(baskets: DataFrame, popular: int) -> DataFrame:
    """How many listeners every two artists share: (a, b, of_a, of_b, common), both ways round.

    ``of_a`` and ``of_b`` are the listeners of either.  Every two pieces of a
    listener meet in a place of their own, so no task makes all pairs of a very
    active one.  Each artist is sent along with the list it meets, not with
    each artist of it, to the one task that counts its pairs.  Pairs of artists
    with more than ``popular`` listeners repeat so often that they are added
    up before they are sent.
    """
    others = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    left = baskets.select("user_id", F.col("piece").alias("i"), others.alias("j"), F.arrays_zip("artists", "listeners").alias("own"))
    right = baskets.select("user_id", others.alias("i"), F.col("piece").alias("j"), "artists", "listeners")
    met = left.join(right, ["user_id", "i", "j"]).select(F.inline("own").alias("a", "of_a"), "artists", "listeners")
    total = baskets.groupBy("user_id").agg(F.sum(F.size("artists")).alias("n")).agg(F.sum(F.col("n") * F.col("n"))).first()[0] or 0
    tasks = max(baskets.sparkSession.sparkContext.defaultParallelism, -(-total // PAIRS_PER_TASK))

    def counted(rows: DataFrame) -> DataFrame:
        pairs = rows.select("a", "of_a", "listeners", F.posexplode("artists").alias("at", "b"))
        return (
            pairs.where("a <> b")
            .groupBy("a", "b")
            .agg(F.first("of_a").alias("of_a"), F.first(F.col("listeners")[F.col("at")]).alias("of_b"), F.count(F.lit(1)).alias("common"))
        )

    ordinary = counted(met.where(F.col("of_a") <= popular).repartition(tasks, "a"))
    return ordinary.unionByName(counted(met.where(F.col("of_a") > popular)))


def similar_artists(
    plays: DataFrame, k: int = 10, piece_artists: int = PIECE_ARTISTS, popular: int = POPULAR_LISTENERS
) -> DataFrame:
    """Each artist's k nearest ones: (artist_id, rank, similar_id, common, similarity).

    ``plays`` has (user_id, artist_id, weight).  A user with a weight above 0
    is a listener.  ``common`` counts shared listeners, and ``similarity``
    divides it by the listeners of either artist.  Ties go to the smaller
    ``similar_id``; artists that share no listener are not similar.
    """
    heard = plays.where("weight > 0").select("user_id", "artist_id").dropna().distinct()
    baskets = stored(_baskets(stored(heard, "heard_artists"), piece_artists), "listener_baskets")
    either = F.col("of_a") + F.col("of_b") - F.col("common")
    rated = _common_listeners(baskets, popular).select(
        F.col("a").alias("artist_id"), F.col("b").alias("similar_id"), "common", (F.col("common") / either).alias("similarity")
    )
    nearest = Window.partitionBy("artist_id").orderBy(F.col("similarity").desc(), "similar_id")
    return (
        rated.withColumn("rank", F.row_number().over(nearest).cast("bigint"))
        .where(F.col("rank") <= k)
        .select("artist_id", "rank", "similar_id", "common", "similarity")
    )
