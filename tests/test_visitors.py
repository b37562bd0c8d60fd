"""Reports on sizes, audiences, page moves and routes against plain versions of them."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from loglens.operators import navigation
from loglens.plans import traffic
from loglens.plans.sql_fragments import ACCEPTED, clf_group, utc_time
from tests.compare import duck

ROWS = f"""
SELECT ip, url, utc, size FROM (
  SELECT {clf_group(1)} AS ip, {clf_group(6)} AS url, {utc_time(clf_group(4))} AS utc, {clf_group(9)} AS size
  FROM access_lines WHERE {ACCEPTED})"""


@pytest.fixture(scope="module", params=["small", "odd"])
def root(request, small_root, odd_root) -> str:
    return small_root if request.param == "small" else odd_root


@pytest.fixture(scope="module")
def rows(root) -> list[tuple]:
    return duck(root).execute(ROWS).fetchall()


def test_size_quantiles_are_within_one_percent(spark, root, rows):
    sizes = defaultdict(list)
    for _, url, utc, size in rows:
        if utc and size != "-":
            sizes[url, utc.date()].append(int(size))
            sizes[url, None].append(int(size))
    got = traffic.request_size_quantiles(spark, root).collect()
    assert len(got) == len(sizes)
    for url, day, sized, *estimates in got:
        own = sorted(sizes[url, day])
        assert sized == len(own)
        for share, estimate in zip((0.5, 0.95), estimates, strict=True):
            assert bisect_right(own, estimate) / sized >= share - 0.01
            assert bisect_left(own, estimate) / sized <= share + 0.01


def test_audiences_are_within_three_percent(spark, root, rows):
    clients = defaultdict(set)
    for ip, url, utc, _ in rows:
        if utc:
            end = min([at for at in (url.find("/", 1), url.find("?", 1)) if at > 0], default=len(url))
            clients[url[:end]].add(ip)
    got = {(a, b): counts for a, b, *counts in traffic.audience_overlap(spark, root).collect()}
    assert set(got) == set(combinations(sorted(clients, key=str.encode), 2))
    for (a, b), (clients_a, clients_b, shared) in got.items():
        assert clients_a == pytest.approx(len(clients[a]), rel=0.03)
        assert clients_b == pytest.approx(len(clients[b]), rel=0.03)
        assert abs(shared - len(clients[a] & clients[b])) <= 0.03 * len(clients[a] | clients[b])


def test_importance_solves_its_equation(spark, root, rows):
    views = defaultdict(set)
    for ip, url, utc, _ in rows:
        if utc:
            views[ip].add((utc, url.encode()))
    moves: dict[bytes, Counter] = defaultdict(Counter)
    for own in views.values():
        for (at, page), (later, after) in pairwise(sorted(own)):
            if page != after and (later - at).total_seconds() < 1800:
                moves[page][after] += 1
    got = {row["page"].encode(): row["importance"] for row in traffic.page_importance(spark, root).collect()}
    assert set(got) == {page for own in views.values() for _, page in own}
    assert sum(got.values()) == pytest.approx(1)
    ended = sum(value for page, value in got.items() if page not in moves)
    want = dict.fromkeys(got, (0.15 + 0.85 * ended) / len(got))
    for page, after in moves.items():
        for target, times in after.items():
            want[target] += 0.85 * got[page] * times / after.total()
    assert all(got[page] == pytest.approx(value, abs=1e-9) for page, value in want.items())


def test_importance_takes_few_steps(spark, root, monkeypatch):
    written = []
    store = navigation.stored
    monkeypatch.setattr(navigation, "stored", lambda df, job: written.append(job) or store(df, job))
    traffic.page_importance(spark, root)
    assert written.count("page_values") <= 8


def test_templates_match_plain_rule(spark, root, rows):
    hits = Counter(url for _, url, _, _ in rows)
    going = {url: ([], url.split("?")[0].split("/")) for url in hits}
    for depth in range(max(len(parts) for _, parts in going.values())):
        following = defaultdict(set)
        for template, parts in going.values():
            if depth < len(parts):
                following[tuple(template)].add(parts[depth])
        for template, parts in going.values():
            if depth < len(parts):
                template.append("{}" if len(following[tuple(template)]) > 25 else parts[depth])
    want: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    for url, (template, _) in going.items():
        want["/".join(template)][0] += 1
        want["/".join(template)][1] += hits[url]
    got = {template: [urls, n] for template, urls, n in traffic.url_templates(spark, root).collect()}
    assert got == want
