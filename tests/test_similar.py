"""Very active listeners are split without changing any count."""

from __future__ import annotations

from loglens.operators.similar import similar_artists
from loglens.sources import tables
from tests.compare import rows_of_spark, same_rows


def test_pieces_do_not_change_the_result(spark, odd_root):
    plays = tables.listens(spark, odd_root)
    whole = rows_of_spark(similar_artists(plays, 10))
    assert same_rows(rows_of_spark(similar_artists(plays, 10, piece_artists=7)), whole)
    assert len(whole) > 100


def test_popular_artists_do_not_change_the_result(spark, odd_root):
    plays = tables.listens(spark, odd_root)
    whole = rows_of_spark(similar_artists(plays, 10))
    for popular in (0, 2):
        assert same_rows(rows_of_spark(similar_artists(plays, 10, popular=popular)), whole)


def test_no_signal_no_neighbour(spark):
    rows = [(1, 1, 5), (1, 2, 0), (1, 3, None), (2, 1, 1), (2, 4, 1), (2, 4, 1), (3, 4, 2), (1, 4, -1)]
    got = similar_artists(spark.createDataFrame(rows, "user_id bigint, artist_id bigint, weight bigint"))
    assert rows_of_spark(got.orderBy("artist_id")) == [(1, 1, 4, 1, round(1 / 3, 6)), (4, 1, 1, 1, round(1 / 3, 6))]
