"""Personal identifiers by format, and more of them by the words before them.

Formats find e-mail addresses, IP addresses, payment cards and phone numbers.
Long mixed values assigned to a secret's name, as in ``password=``, are seeds
as well.  All seeds teach the operator where identifiers stand: the name a value
is assigned to, or else the two words before it, form a lexical pattern.
Patterns and the identifier-like tokens that follow them make a graph, over
which confidence spreads for a few rounds:

* a pattern is as confident as the mean score of the distinct tokens after it;
* a token that is no seed scores as its best supported pattern does.

Tokens after patterns of high confidence are identifiers too, whatever their
format.  Words before a value are sought back to the last match of its kind.
Two words count only if a seed follows them most of the times they
occur in the corpus, so that common words never become a pattern by chance.
Everything runs as DataFrame operations without Python functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import pick
from loglens.session import stored

#: In the order in which spans are listed.  Repetitions are possessive, and no
#: match is tried inside a run of characters that has failed, so that a very
#: long run takes linear time; the matches are those of the plain patterns
#: [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+ ,
#: [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+) , [0-9]([ -]?[0-9])+ and
#: \+[0-9][ ().0-9-]+[0-9] .
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
DISCOVERED = "other"
KINDS = [*FORMATS, DISCOVERED]
#: Tokens of letters, digits and joining marks with four digits or more.
TOKEN = r"(?<![0-9A-Za-z@._+/-])(?=(?:[A-Za-z@._+/-]*+[0-9]){4})[0-9A-Za-z@._+/-]++"
#: The name to which a value is assigned, at the end of the text before it.
LABEL = r"""(?<![A-Za-z0-9_-])([A-Za-z_][A-Za-z0-9_-]*+)["']?\s*+[=:]\s*+["']?$"""
#: Two whole words at the end of the text before a value.
TWO_WORDS = r"""(?<!\S)(\S++\s++\S++)\s++["'(\[<]?$"""
#: Names of secrets, and what their values look like when they are no plain word.
SECRET_LABEL = "(?i)passw|passphrase|pwd|secret|token|credential|api_?-?key|access_?-?key|account"
SECRET_VALUE = "^(?=.*[0-9])(?=.*[A-Za-z]).{12,}$"

ROUNDS = 3
MIN_CONFIDENCE = 0.8
#: Distinct seeds that a pattern must have been seen with.
MIN_SEEDS = 3
#: Of all places where a pattern's two words occur, the share before a seed.
MIN_SHARE = 0.5

_SPAN_TYPE = "array<struct<kind: int, start: int, end: int>>"


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _matches(text: Column, pattern: str) -> Column:
    """All matches with their places: array of (match, start, end, near), by code point.

    ``near`` is the end of what lies between a match and the one before it.

    The text between matches gives the places, and is cut out only where there
    are any.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)

    def near(gap: Column) -> Column:
        return F.substring_index(F.translate(gap, "\t\n\x0b\f\r", "     "), " ", -4).alias("near")

    lengths = F.zip_with(found, gaps, lambda m, gap: F.struct(m.alias("match"), F.length(gap).alias("gap"), near(gap)))
    none = F.array().cast("array<struct<match: string, start: int, end: int, near: string>>")

    def follow(before: Column, item: Column) -> Column:
        start = F.coalesce(F.try_element_at(before, F.lit(-1))["end"], F.lit(0)) + item["gap"]
        end = start + F.length(item["match"])
        place = F.struct(item["match"].alias("match"), start.alias("start"), end.alias("end"), item["near"].alias("near"))
        return F.concat(before, F.array(place))

    # The last gap has no match after it.
    placed = F.aggregate(F.filter(lengths, lambda item: item["match"].isNotNull()), none, follow)
    return F.when(F.size(found) > 0, placed).otherwise(none)


def _format_matches(text: Column) -> Column:
    """What the formats find: array of (kind, match, start, end, near), in order."""

    def found(number: int, kind: str) -> Column:
        valid = F.filter(_matches(text, FORMATS[kind]), lambda m: _valid(kind, m["match"]))
        return F.transform(
            valid, lambda m: F.struct(F.lit(number).alias("kind"), m["match"], m["start"], m["end"], m["near"])
        )

    return F.concat(*[found(number, kind) for number, kind in enumerate(FORMATS)])


def _spans(matches: Column) -> Column:
    return F.transform(matches, lambda m: F.struct(m["kind"], m["start"], m["end"])).cast(_SPAN_TYPE)


def format_spans(text: Column) -> Column:
    """The spans that the formats find: array of (kind, start, end), in order."""
    return _spans(_format_matches(text))


def _candidates(text: Column, known: Column) -> Column:
    """Format matches and other identifier-like tokens.

    An array of (known, seed, value, start, end, pattern); ``known`` marks format
    matches, and a pattern that is a name ends in ``=``.
    """
    apart = F.filter(
        _matches(text, TOKEN),
        lambda m: ~F.exists(known, lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"])),
    )

    def read(item: Column) -> Column:
        return F.struct(
            item["match"].alias("value"),
            item["start"].alias("start"),
            item["end"].alias("end"),
            F.regexp_extract(item["near"], LABEL, 1).alias("label"),
            F.regexp_extract(item["near"], TWO_WORDS, 1).alias("words"),
        )

    def described(item: Column, known: bool) -> Column:
        secret = item["label"].rlike(SECRET_LABEL) & item["value"].rlike(SECRET_VALUE)
        named = F.concat(item["label"], F.lit("="))
        return F.struct(
            F.lit(known).alias("known"),
            (F.lit(known) | secret).alias("seed"),
            item["value"].alias("value"),
            item["start"].alias("start"),
            item["end"].alias("end"),
            F.lower(F.when(item["label"] != "", named).otherwise(F.regexp_replace(item["words"], " +", " "))).alias("pattern"),
        )

    return F.concat(
        F.transform(F.transform(known, read), lambda s: described(s, True)),
        F.transform(F.transform(apart, read), lambda m: described(m, False)),
    )


def confident_patterns(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Patterns of high confidence that reveal something.

    ``candidates`` holds (known, seed, value, pattern), ``texts`` the column
    ``text`` of the whole corpus.
    """
    graph = stored(
        candidates.where("pattern <> ''")
        .groupBy("pattern", "value")
        .agg(F.max("seed").alias("seed"), F.max(~F.col("known")).alias("new"), F.count("*").alias("times")),
        "identifier_graph",
    )
    scores = graph.withColumn("score", F.col("seed").cast("double"))
    for _ in range(ROUNDS):
        patterns = scores.groupBy("pattern").agg(
            F.avg("score").alias("confidence"),
            F.count_if("seed").alias("seeds"),
            F.sum(F.when(F.col("seed"), F.col("times")).otherwise(0)).alias("before_seeds"),
            F.max("new").alias("reveals"),
        )
        # Support damps what a pattern with few seeds says about a token.
        strength = F.col("confidence") * F.least(F.col("seeds") / MIN_SEEDS, F.lit(1.0))
        said = patterns.select("pattern", strength.alias("strength"))
        values = (
            graph.join(said, "pattern")
            .groupBy("value")
            .agg(F.max(F.when(F.col("seed"), 1.0).otherwise(F.col("strength"))).alias("score"))
        )
        scores = graph.join(values, "value")
    sure = stored(
        patterns.where((F.col("confidence") >= MIN_CONFIDENCE) & (F.col("seeds") >= MIN_SEEDS) & F.col("reveals")),
        "identifier_patterns",
    )
    words = F.split(F.lower("text"), r"[ \t\n\x0b\f\r]+")
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda one, other: F.concat_ws(" ", one, other))
    counted = (
        texts.select(F.explode(pairs).alias("pattern"))
        .join(sure.where("NOT endswith(pattern, '=')").select("pattern", "before_seeds"), "pattern")
        .groupBy("pattern", "before_seeds")
        .count()
    )
    common = counted.where(F.col("before_seeds") < MIN_SHARE * F.col("count"))
    return sure.join(common, "pattern", "left_anti").select("pattern")


def find_identifiers(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) of every row of ``docs``.

    ``spans`` holds (kind, start, end) in order, where ``kind`` is a position in
    ``KINDS`` and places count code points, the end exclusive.  Null and empty
    texts have no spans.  Repeated rows and null ids stay; other columns are
    ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = pick(docs, **{id_col: id_col, "text": text_col})
    scanned = (
        texts.select(id_col, text.alias("text"), _format_matches(text).alias("known"))
        .select(id_col, _spans(F.col("known")).alias("spans"), _candidates(F.col("text"), F.col("known")).alias("candidates"))
        .withColumn("row", F.monotonically_increasing_id())
    )
    rows = stored(scanned, "identifiers")
    candidates = rows.select("row", F.inline("candidates"))
    more = (
        candidates.where("NOT known")
        .join(confident_patterns(candidates, texts), "pattern", "left_semi")
        .groupBy("row")
        .agg(F.collect_list(F.struct(F.lit(len(FORMATS)).alias("kind"), "start", "end")).alias("more"))
    )
    every = F.concat("spans", F.coalesce("more", F.array().cast(_SPAN_TYPE)).cast(_SPAN_TYPE))
    return rows.select("row", id_col, "spans").join(more, "row", "left").select(id_col, F.array_sort(every).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as text: ``kind:start:end`` joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ","
    )


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind, as in ``[email]``.

    Of spans that overlap, the later one's rest goes with the earlier one.
    """
    names = F.array(*map(F.lit, KINDS))
    by_place = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def replace(done: Column, s: Column) -> Column:
        mark = F.concat(F.lit("["), F.element_at(names, s["kind"] + 1), F.lit("]"))
        gap = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        return F.struct(
            F.concat(done["out"], F.when(s["start"] >= done["at"], F.concat(gap, mark)).otherwise("")).alias("out"),
            F.greatest(done["at"], s["end"]).alias("at"),
        )

    return F.aggregate(
        by_place, start, replace, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    )
