"""Corpus operators against plain single-text versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.llm import (
    classifier,
    components,
    decontaminate,
    extraction,
    identifiers,
    packing,
    quality_rules,
    sharding,
    simhash,
    tokencount,
    warc,
)
from loglens.llm.wordtokens import WordTokenizer
from tests.llm import plain

DOCS = "doc_id bigint, text string, items string, fp int"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_texts() -> list[str | None]:
    """Odd texts, and passages of invented words with copies and small changes."""
    rng = random.Random(5)
    words = [a + b for a in ("ba", "do", "fé", "ΟΣ", "x1") for b in ("ka", "li", "mo", "ñu", "🙂", "")]
    texts: list[str | None] = [None, "", " \n\t", "one", "Two words", "\x85 ", "A" * 50_000, "a b " * 9_000]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.randrange(8, 400))]
        texts += [" ".join(base), " ".join(base), " ".join([*base, "end"]), "\n".join(base[:30])]
    texts.append("mail a.b@c.example.com_x@d.example 1.2.3.4.5.6.7.8 300.1.1.1 4111 1111 1111 1111 +1 (017) 555-5036 +12 5")
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(at, text, "other", 1) for at, text in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, (None, "no id", "other", 1)], DOCS).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id bigint, text string")


def test_passages_match_plain_search(spark, docs, empty):
    texts = made_up_texts()
    items = [(at, " ".join((texts[at] or "").split()[5:25])) for at in range(8, 40, 4)]
    items += [(100, "Two words"), (101, None), (102, "..."), (None, "fédo ba")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    want_items = [("" if item is None else item, text) for item, text in items]
    for words in (decontaminate.MAX_PASS_WORDS, 50):
        marked = decontaminate.mark_passages(docs, benchmark, max_pass_words=words)
        for row in marked.collect():
            hit = sum(span["end"] - span["first"] for span in row["hit_spans"])
            found = hashlib.sha256(",".join(row["items"]).encode()).hexdigest()
            got = (row["n_words"], hit, len(row["items"]), found, hit > 0)
            assert got == plain.overlap(row["text"], want_items)
    assert decontaminate.mark_passages(empty, benchmark).count() == 0
    assert decontaminate.mark_passages(docs, benchmark.limit(0)).where("size(items) > 0").count() == 0


def test_rule_statistics_match_plain_counts():
    for text in [*made_up_texts(), "a b c d e f a b c d e g\nx\n\nx\n x"]:
        assert quality_rules.statistics(text) == plain.rule_statistics(text)


def test_forest_rejects_symbol_junk_only(spark, empty):
    rng = random.Random(3)
    clean = [" ".join("".join(rng.choices("aeioubdklm", k=rng.randrange(2, 9))) for _ in range(60)) for _ in range(120)]
    rows = [(at, text if at % 4 else text.replace(" ", "### "), int(at % 4 > 0)) for at, text in enumerate(clean)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = quality_rules.fit_model(table.select("doc_id", "text"), table.where("doc_id < 60"))
    judged = quality_rules.judge(table, model).where("doc_id >= 60")
    assert judged.where("kept AND quality = 0").count() == 0
    assert judged.where("kept AND quality = 1").count() >= 0.9 * judged.where("quality = 1").count()
    assert quality_rules.fit_model(empty, table) is None
    assert quality_rules.judge(empty, None).count() == 0


def test_format_spans_match_plain_patterns(spark, docs, empty):
    rng = random.Random(9)
    pieces = ["a@b", ".c", "@", "1.2", ".3.4", "+1 ", "(555)", "-0", "4111 1111 ", "1111-1111", "🙂", " ", "_", "%", "12", "+", "x"]
    odd = ["".join(rng.choices(pieces, k=12)) for _ in range(400)] + ["1" * 60_000, "1 " * 30_000, "a." * 30_000]
    rows = spark.createDataFrame([(1000 + at, text) for at, text in enumerate(odd)], "doc_id bigint, text string")
    texts = docs.select("doc_id", "text").union(rows)
    found = texts.select("text", identifiers.format_spans(F.coalesce("text", F.lit(""))).alias("spans")).collect()
    for text, spans in found:
        assert [(identifiers.KINDS[s["kind"]], s["start"], s["end"]) for s in spans] == plain.format_spans(text)
    assert identifiers.find_identifiers(texts).count() == texts.count()
    assert identifiers.find_identifiers(empty).count() == 0


def test_contexts_of_known_identifiers_reveal_others(spark):
    # Invented account numbers after words that addresses stand after, too.
    known = [(at, f"Please write to user{at}@mail.example today.") for at in range(20)]
    rows = [*known, (50, "Please write to 5551234x now."), (51, "There were 20245 of them.")]
    found = identifiers.find_identifiers(spark.createDataFrame(rows, "doc_id bigint, text string"))
    spans = {r["doc_id"]: r["s"] for r in found.select("doc_id", identifiers.span_text(F.col("spans")).alias("s")).collect()}
    assert spans[50] == "other:16:24" and spans[51] == "" and spans[3] == "email:16:34"
    # Invented secrets: long ones teach their names, which then reveal a short one.
    secrets = [(at, f'so token = "{at}f0e{at * 7919}ab77c{at}" or\n{"x" * 90} password={at:04}ab99{at}cdef00') for at in range(20)]
    secrets += [(60, "my password=ab1234 here"), (61, "build = 20240117x and page: 12345")]
    found = identifiers.find_identifiers(spark.createDataFrame(secrets, "doc_id bigint, text string"))
    spans = {r["doc_id"]: r["spans"] for r in found.collect()}
    assert [len(spans[at]) for at in (3, 19, 60, 61)] == [2, 2, 1, 0] and spans[60][0]["start"] == 12
    # Words that are common elsewhere are no pattern, however many addresses follow them.
    plenty = [*known, (50, "Please write to 5551234x now."), *[(at, "They write to friends.") for at in range(60, 90)]]
    found = identifiers.find_identifiers(spark.createDataFrame(plenty, "doc_id bigint, text string"))
    assert found.where("doc_id = 50 AND size(spans) > 0").count() == 0
    text = spark.createDataFrame([("é a@b.cd 1.2.3.4",)], "text string")
    assert text.select(identifiers.redact(F.col("text"), identifiers.format_spans(F.col("text")))).first()[0] == "é [email] [ip]"


def test_fingerprints_and_groups_match_plain_versions(docs, empty):
    rows = simhash.near_duplicates(docs.where("doc_id IS NOT NULL")).collect()
    texts = made_up_texts()
    prints = {r["doc_id"]: int(r["fingerprint"], 16) for r in rows}
    assert prints == {at: plain.simhash(text) for at, text in enumerate(texts)}
    ids = sorted(prints)
    want = plain.components(ids, [prints[i] for i in ids])
    assert {r["doc_id"]: r["component_id"] for r in rows} == want
    assert simhash.near_duplicates(empty).count() == 0


def test_keys_and_links_find_every_near_fingerprint(spark):
    rng = random.Random(2)
    values = [rng.getrandbits(64) for _ in range(60)]
    # Chains of changes by two bits, and a ball of one-bit changes.
    for _ in range(60):
        bits = rng.sample(range(64), 2)
        values.append(values[-1] ^ 1 << bits[0] ^ 1 << bits[1])
    values += [values[0] ^ 1 << bit for bit in range(64)]
    values = sorted(set(values))
    signed = np.array(values, dtype=np.uint64).view(np.int64).tolist()
    prints = spark.createDataFrame([(v,) for v in signed], "fp bigint")
    keys = {r["fp"]: set(r["k"]) for r in prints.select("fp", simhash.fuzzy_keys(F.col("fp")).alias("k")).collect()}
    for bits in (1, 2):
        want = plain.components(signed, values, bits)
        for a, p in zip(signed, values, strict=True):
            for b, q in zip(signed, values, strict=True):
                assert (p ^ q).bit_count() > 2 or keys[a] & keys[b]
        roots = {r["node"]: r["root"] for r in components.stars(simhash.linked_fingerprints(prints, bits)).collect()}
        groups = {v: roots.get(v, v) for v in signed}
        assert len({(groups[v], want[v]) for v in signed}) == len(set(want.values())) == len(set(groups.values()))


def test_word_tokens_equal_the_tokenizers_own():
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    own, library = WordTokenizer(path), Tokenizer.from_file(path)
    rng = random.Random(4)
    parts = [*" \n\t\x0b\x1c\x85\xa0aeéßµªİΣς中🙂01.,-'\x00", "'s", "The", "<|endoftext|>", "<|ENDOFTEXT|>", "́"]
    for text in [t or "" for t in made_up_texts()] + ["".join(rng.choices(parts, k=20)) for _ in range(3000)]:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(docs, empty):
    path = tokenizer_file("word_bpe_49k.json")
    rows = packing.pack(docs, path, size=256).collect()
    tokenizer = WordTokenizer(path)
    whole = {at: tokenizer.encode(text or "") + bytes(4) for at, text in enumerate(made_up_texts())}
    for row in (r for r in rows if r["doc_id"] is not None):
        ids = whole[row["doc_id"]][4 * row["start"] : 4 * (row["start"] + row["length"])]
        assert (row["ids_crc32"], row["ids"]) == (zlib.crc32(ids), np.frombuffer(ids, "<i4").tolist())
    assert sum(r["length"] for r in rows if r["doc_id"] is not None) == sum(map(len, whole.values())) // 4
    ends: dict[int, int] = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= 256
    assert len(ends) <= sum(ends.values()) / 256 * 1.1 + 1
    assert packing.pack(empty, path).count() == 0


def test_crossover_keeps_every_piece():
    rng = np.random.default_rng(1)
    counts = np.bincount(rng.integers(1, 65, 3000), minlength=65)
    one, other = packing.fill(counts.copy(), 64), packing.fill(counts.copy(), 64, rng)
    child = packing.crossover(one, other, counts, 64, rng)
    placed = np.zeros(65, dtype=np.int64)
    for lengths, times in child:
        assert sum(lengths) <= 64
        np.add.at(placed, list(lengths), times)
    assert (placed == counts).all()


def test_shards_are_contiguous_and_even(spark, empty):
    rows = spark.range(5000).select((F.col("id") % 1700).alias("doc_id"), (1 + F.col("id") * 37 % 900).alias("size"), F.lit(7).alias("shard"))
    placed = sharding.shard_by_bytes(rows, ["doc_id"], "size", 8).orderBy("shard", "slot").collect()
    assert [r["doc_id"] for r in placed] == sorted(r["doc_id"] for r in placed)
    sizes: dict[int, int] = {}
    for row in placed:
        sizes[row["shard"]] = sizes.get(row["shard"], 0) + row["size"]
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 900
    for shard in sizes:
        assert [r["slot"] for r in placed if r["shard"] == shard] == list(range(sum(r["shard"] == shard for r in placed)))
    assert sharding.shard_by_bytes(empty.withColumn("size", F.lit(1)), ["doc_id"], "size", 8).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T &amp; t</title><script>var a = "<p>no</p>";</script></head>
<body class="with-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class='cookie-notice'>We use cookies.</div><{0}><h1>A  title</h1><p>First &lt;b&gt; <b>bold</b>ed&nbsp;text, long enough.
<p>Next.<br>Line<div class="ad">Buy now, really long advert text</div><p>Last one.</p>
<section id="comments"><p>Nice!</p></section></{0}><aside>More</aside><form><label>Name</label></form>
<footer>&copy; Site</footer></body></html>"""


def test_main_text_leaves_out_everything_else():
    want = "A title First <b> bolded text, long enough. Next. Line Last one."
    assert extraction.main_text(PAGE.replace("{0}", "article")) == want
    assert extraction.main_text(PAGE.replace("{0}", "div")) == want
    assert [extraction.main_text(html) for html in (None, "", "<p>", "<p>a &amp b", "x <b>y", "<!-- a")] == ["", "", "", "a & b", "x y", ""]


RUNNING = " ".join(["Running text of a made-up page goes on, sentence by sentence."] * 6)
STORY = f"<h1>Title</h1><p>{RUNNING}</p><p>Short.</p><p>{RUNNING}</p>"
STORY_TEXT = f"Title {RUNNING} Short. {RUNNING}"


@pytest.mark.parametrize("wrapper", ['div class="has-sidebar"', 'section id="comments-open"', 'form id="page"'])
@pytest.mark.parametrize("home", ["article", "div"])
def test_main_text_survives_layout_words_around_it(wrapper, home):
    beside = '<nav>Home</nav><div class="sidebar">More of it</div>'
    page = f"<body><{wrapper}>{beside}<{home}>{STORY}</{home}>{beside}</{wrapper.split()[0]}></body>"
    assert extraction.main_text(page) == STORY_TEXT


def test_main_text_is_found_by_the_weight_of_its_lines():
    menu = "<div>" + "".join(f'<p><a href="/">{name}</a></p>' for name in ("Home", "About us", "Contact", "Products")) + "</div>"
    notice = '<div>We use cookies on this site. <a href="/">Accept</a></div>'
    teasers = '<article><h3><a href="/">Other story</a></h3><p>A short teaser.</p></article>' * 4
    assert extraction.main_text(f"<body>{menu}{notice}<div>{STORY}</div>{notice}{menu}</body>") == STORY_TEXT
    assert extraction.main_text(f"<article>{menu}{STORY}<div>The end.</div>{menu}</article>") == f"{STORY_TEXT} The end."
    assert extraction.main_text(f"<div>{STORY}</div>{teasers}") == STORY_TEXT


def test_token_counts_equal_the_librarys():
    import sentencepiece

    path = tokenizer_file("piece_bpe_32k.model")
    counter, library = tokencount.TokenCounter(path), sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(6)
    parts = [*" \n\t\rabeéß中🙂01.,-_▁\x00'(){}", "  ", "the", "in", "</s>"]
    for text in [t or "" for t in made_up_texts()] + ["".join(rng.choices(parts, k=25)) for _ in range(3000)]:
        want = len(library.encode(text))
        assert counter.count(text) == want
        assert counter.count(text, chunk=11 + len(text) // 50) == want


def test_archive_round_trip(spark, scratch):
    long = "<p>é\r\n\r\nWARC/1.1\r\n\r\n" + "x" * 200
    pages = [(5, "http://b.example/x?q=1", long), (2, "http://a.b.example:80/", long), (9, None, long), (3, "http://b.example/x?q=1", "ab")]
    pages += [(4, "bad [url", None), (6, "http://c.example/\r\nX: y", "ab"), (None, "http://n.example", long)]
    warc.write_archive(spark.createDataFrame(pages, "page_id bigint, url string, html string"), f"{scratch}/archive")
    warc.write_index(warc.read_captures(spark, f"{scratch}/archive"), f"{scratch}/index")
    rows = {r["page_id"]: r for r in warc.read_index(spark, f"{scratch}/index").collect()}
    assert rows.keys() == {page for page, _, _ in pages}
    for page, _, html in pages:
        payload = (html or "").encode()
        again = page in (5, 9)
        assert rows[page]["payload_digest"] == hashlib.sha256(payload).hexdigest()
        assert (rows[page]["payload_bytes"], rows[page]["record_type"]) == (len(payload), "revisit" if again else "response")
        assert rows[page]["refers_to"] == (2 if again else None)
    found = warc.find_captures(spark, f"{scratch}/index", "http://b.example/x?q=1")
    assert [capture["page_id"] for capture in found] == [3, 5]
    assert warc.read_payload(spark, found[0]) == b"ab"
    assert warc.find_captures(spark, f"{scratch}/index", "http://none.example/") == []
    warc.write_archive(spark.createDataFrame([], "page_id bigint, url string, html string"), f"{scratch}/none")
    warc.write_index(warc.read_captures(spark, f"{scratch}/none"), f"{scratch}/none-index")
    assert warc.read_index(spark, f"{scratch}/none-index").count() == 0


def test_classifier_learns_held_out_labels(spark, small_root, empty):
    docs = spark.read.parquet(os.path.join(small_root, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(small_root, "labels.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = classifier.score(docs, classifier.fit(docs, labels.where(~held_out)))
    rows = scored.join(labels, "doc_id").where(held_out).select("score", "quality").collect()
    good, bad = ([r["score"] for r in rows if r["quality"] == q] for q in (1, 0))
    assert np.mean([(g > b) + (g == b) / 2 for g in good for b in bad]) > 0.9
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id bigint, text string")
    model = classifier.fit(docs, labels)
    assert all(0 <= r["score"] <= 1 for r in classifier.score(odd, model).collect())
    assert classifier.fit(empty, labels) is None
    assert classifier.score(empty, None).count() == 0


def test_pipeline_applies_every_stage(spark, small_root):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(small_root, "documents.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, small_root)
        assert kept.dtypes == docs.dtypes
        assert kept.join(before, "doc_id", "left_anti").count() == 0
    texts = [r["text"] for r in kept.collect()]
    assert not any(plain.format_spans(text) for text in texts)
    assert len({re.sub(r"\s+", " ", text) for text in texts}) == len(texts)
    packed = corpus_pipeline.run(spark, small_root)
    assert packed.select("doc_id").distinct().count() == len(texts)


def test_pipeline_rows_keep_their_numbers_when_scans_are_split_anew(spark, scratch):
    import corpus_pipeline

    # Made-up texts: every third holds an invented address, and every text stands twice.
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(10**6)}x" for _ in range(40)) + f" u{n}@mail.example" * (n % 3 == 0) for n in range(60)]
    rows = [(at, text) for at, text in enumerate(texts + texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string").repartition(12, "doc_id").write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    split = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(split)
    try:
        spark.conf.set(split, "1g")
        redacted = corpus_pipeline.redact_identifiers(spark, docs, scratch)
        single = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
        spark.conf.set(split, "1k")
        masked = {r["doc_id"]: r["text"] for r in redacted.collect()}
        kept = sorted(r["doc_id"] for r in single.collect())
    finally:
        spark.conf.set(split, before)
    assert masked == {at: re.sub(r"\S+@\S+", "[email]", text) for at, text in rows}
    assert kept == list(range(60))
