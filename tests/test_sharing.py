"""The shareable copy of the request log against pseudonyms computed one by one."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import pytest

from loglens.plans import loading
from loglens.plans.sql_fragments import ACCEPTED, REQUEST_FIELDS
from loglens.sources import sharing
from tests.compare import duck

ROWS = f"SELECT ip, username, time, method, url, protocol, status, size FROM (SELECT {REQUEST_FIELDS} FROM access_lines WHERE {ACCEPTED})"


@pytest.fixture(params=["small", "odd"])
def root(request, small_root, odd_root) -> str:
    return small_root if request.param == "small" else odd_root


def test_copy_holds_every_request_under_lasting_pseudonyms(spark, root, scratch):
    path = f"{scratch}/keys"
    inner, outer = sharing.pseudonym_keys(spark, path).first()

    def named(kind, value):
        if value is None:
            return None
        return sha256(outer + sha256(inner + f"{kind}:{value}".encode()).digest()).hexdigest()

    expected = Counter(
        (named("client", ip), named("user", user), *rest) for ip, user, *rest in duck(root).execute(ROWS).fetchall()
    )
    assert expected
    for _ in range(2):
        assert Counter(map(tuple, loading.shareable_request_log(spark, root, path).collect())) == expected


def test_other_keys_give_other_pseudonyms(spark, scratch):
    # A made-up log line.
    lines = spark.createDataFrame([('10.0.0.1 - ann [01/Jan/2024:00:00:00 +0000] "GET / HTTP/1.1" 200 -',)], "line string")
    one, other = (
        sharing.shareable_requests(lines, sharing.pseudonym_keys(spark, f"{scratch}/{name}")).first() for name in "ab"
    )
    assert one["client"] != other["client"] and one["username"] != other["username"]
    assert one["size"] is None and one["status"] == 200


def test_keys_left_by_a_failed_run_are_replaced_or_kept_for_good(spark, scratch):
    path = f"{scratch}/keys"
    half = spark.createDataFrame([(b"a" * 64, b"b" * 64)], "inner binary, outer binary")
    half.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
    first = sharing.pseudonym_keys(spark, path).first()
    assert sharing.pseudonym_keys(spark, path).first() == first
