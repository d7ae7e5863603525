"""Finding personal data: known forms by pattern, others by the contexts that they share with known ones.

E-mail addresses, network addresses, card and phone numbers have fixed forms and are the seeds. The words
around a seed make up lexical patterns. Patterns and the identifiers they surround form a graph, scored in
turns: a pattern is trusted by its sure identifiers against those that also stand in clearly unrelated
places, an identifier by its best pattern. Other identifiers say nothing for or against a pattern, and are
found where a trusted one surrounds them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.staging import staged

# Possessive quantifiers and the looks at what stands before keep the time in proportion to the text.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
#: Shorter runs of digits can't be cards.
CARD = r"[0-9](?:[\x20-]?[0-9]){15,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Other words that may identify someone: six characters or more, with a digit among the first.
IDENTIFIER = r"(?<![0-9A-Za-z])(?=[A-Za-z]{0,12}+[0-9])[0-9A-Za-z._-]{6,}(?<=[0-9A-Za-z])"
KINDS = ("email", "ip", "card", "phone")

#: Turns of scoring, known identifiers that a pattern needs, and the trust from which it counts.
TURNS, SUPPORT, TRUST = 3, 5, 0.9
#: A pattern around SUPPORT identifiers or more is clearly unrelated if a smaller share of them is sure.
RELATED = 0.1
#: Characters before and after an identifier in which its neighbouring words are sought; of longer ones this much counts.
REACH = 60
#: Matches handled as one run, and characters in a piece of text, so that time grows with the text and not its square.
RUN, PIECE = 256, 1024
SPAN = "struct<start: int, end: int, value: string>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def in_runs(items: Column) -> Column:
    """An array cut into arrays of RUN items; an empty one is one empty run."""
    last = F.floor(F.greatest(F.size(items) - 1, F.lit(0)) / RUN).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda run: F.slice(items, run * RUN + 1, F.lit(RUN)))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the digits' check sum holds: from the right, every second digit counts double."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(number, F.length(number) - place, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(place % 2 == 0, digit).when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(0), F.length(number) - 1), F.lit(0), add) % 10 == 0


def is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("decimal(38,0)") <= 255, F.lit(False)))


def is_card(value: Column) -> Column:
    return F.length(digits(value)).between(16, 19) & passes_luhn(digits(value))


def is_phone(value: Column) -> Column:
    return F.length(digits(value)).between(8, 15)


def spans(text: Column, pattern: str, sign: str = "[0-9]") -> Column:
    """All matches of a pattern with their places in characters, the end exclusive.

    The text between matches gives the places. Every match holds the ``sign``, so texts without it are not
    searched for the pattern, which takes much longer.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value")).cast(SPAN)
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")

    def placed(runs: Column) -> Column:
        length = lambda run: F.aggregate(run, F.lit(0), lambda n, pair: n + F.length(pair["gap"]) + F.length(pair["value"]))
        begun = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
        further = lambda state, run: F.struct((state["at"] + length(run)).alias("at"), F.concat(state["starts"], F.array(state["at"])).alias("starts"))
        starts = F.aggregate(runs, begun, further, lambda state: state["starts"])
        return F.flatten(F.zip_with(runs, starts, lambda run, at: F.aggregate(run, F.struct(at.alias("at"), none.alias("spans")), step, lambda state: state["spans"])))

    pairs = F.zip_with(matches, between, lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
    found = bound(pairs, lambda p: bound(in_runs(p), placed))
    return F.when(text.rlike(sign) & text.rlike(pattern), found).otherwise(none)


def known_spans(text: Column) -> Column:
    """Spans of the known forms (kind, start, end, value), by kind and then by place."""
    of_kind = lambda kind, found: F.transform(found, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))
    return F.concat(
        of_kind("email", spans(text, EMAIL, "@")),
        of_kind("ip", F.filter(spans(text, IP), lambda s: is_ip(s["value"]))),
        of_kind("card", F.filter(spans(text, CARD), lambda s: is_card(s["value"]))),
        of_kind("phone", F.filter(spans(text, PHONE, r"\+"), lambda s: is_phone(s["value"]))),
    )


def apart_from(spans_: Column, known: Column) -> Column:
    """The spans that overlap none of the known ones. Each run of spans is held against the known ones near it."""

    def of_run(run: Column) -> Column:
        near = F.filter(known, lambda k: (k["end"] > F.get(run, F.lit(0))["start"]) & (k["start"] < F.get(run, F.size(run) - 1)["end"]))
        return bound(near, lambda n: F.filter(run, lambda s: F.forall(n, lambda k: (s["end"] <= k["start"]) | (s["start"] >= k["end"]))))

    return F.flatten(F.transform(in_runs(spans_), of_run))


def contexts(pieces: Column, span: Column) -> Column:
    """Lexical patterns around a span: the two words before it, and the word on either side.

    ``pieces`` is the text in pieces of PIECE characters, so no context is sought from the start of a long text.
    """

    def cut(start: Column, length: Column) -> Column:
        piece = F.floor(start / PIECE).cast("int")
        there = F.concat(*[F.coalesce(F.get(pieces, piece + k), F.lit("")) for k in (0, 1)])
        return F.lower(F.substring(there, start - piece * PIECE + 1, length))

    before = cut(F.greatest(span["start"] - REACH, F.lit(0)), F.least(span["start"], F.lit(REACH)))
    after = cut(span["end"], F.lit(REACH))
    left, two = F.regexp_extract(before, r"(\S+)\s*$", 1), F.regexp_extract(before, r"(\S+\s+\S+)\s*$", 1)
    right = F.regexp_extract(after, r"^\s*(\S+)", 1)
    made = F.array(F.when(two != "", F.concat(two, F.lit(" _"))), F.when((left != "") & (right != ""), F.concat(left, F.lit(" _ "), right)))
    return F.array_compact(made)


def trusted_identifiers(mentions: DataFrame) -> DataFrame:
    """Values that are not known forms but stand in trusted patterns, from mentions (value, known, patterns)."""
    graph = staged(mentions.select("value", "known", F.explode("patterns").alias("pattern")).groupBy("pattern", "value").agg(F.max("known").alias("known")), "pattern_graph")
    places = staged(mentions.filter("not known").select("value", "patterns").distinct(), "identifier_places")
    found = graph.select("value", F.lit(1.0).alias("score")).limit(0)
    for _ in range(TURNS):
        sure = F.when(F.col("known"), 1.0).otherwise(F.coalesce("score", F.lit(0.0)))
        scored = staged(graph.join(found, "value", "left").select("pattern", "value", "known", sure.alias("score")), "scored_graph")
        unrelated = scored.groupBy("pattern").agg((F.count("*") >= SUPPORT) & (F.avg("score") < RELATED)).toDF("pattern", "unrelated").filter("unrelated")
        # One related pattern is enough for a place, as the words on its other side may be any.
        by_place = places.withColumn("pattern", F.explode("patterns")).join(unrelated, "pattern", "left").groupBy("value", "patterns")
        wrong = by_place.agg(F.count("unrelated") == F.count("*")).toDF("value", "patterns", "wrong").filter("wrong").select("value", "wrong").distinct()
        judged = scored.join(wrong, "value", "left").withColumn("wrong", ~F.col("known") & F.col("wrong").isNotNull())
        right = F.sum(F.when(F.col("wrong"), 0.0).otherwise(F.col("score")))
        counted = F.count_if(F.col("wrong") | (F.col("score") > 0))
        patterns = judged.groupBy("pattern").agg((right / (counted + 0.1)).alias("trust"), F.count_if(F.col("known")).alias("seeds"), F.avg("score").alias("share"))
        trusted = staged(patterns.filter((F.col("trust") >= TRUST) & (F.col("seeds") >= SUPPORT) & (F.col("share") >= RELATED)).select("pattern", "trust"), "trusted_patterns")
        found = staged(graph.filter(~F.col("known")).join(trusted, "pattern").groupBy("value").agg(F.max("trust").alias("score")), "found_identifiers")
    return found.select("value")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every document (doc_id, text).

    Returns doc_id, ``known`` (spans of the fixed forms) and ``learned`` (identifiers found by context), both
    arrays of kind, start, end and value, ordered by kind as in KINDS and then by place. Whole texts are
    read; null counts as empty. Repeated rows get equal results; an empty table gives none.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    known = docs.select(F.monotonically_increasing_id().alias("row"), docs["doc_id"], text.alias("text"), known_spans(text).alias("known"))
    others = known.withColumn("others", bound(spans(F.col("text"), IDENTIFIER), lambda s: apart_from(s, F.col("known"))))
    mention = lambda pieces, is_known: lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), F.lit(is_known).alias("known"), contexts(pieces, s).alias("patterns"))
    pieces = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    found = others.withColumn("mentions", bound(pieces, lambda p: F.concat(F.transform("known", mention(p, True)), F.transform("others", mention(p, False))))).drop("others")
    found = staged(found.drop("text"), "mentions")
    mentions = found.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    learned = F.sort_array(F.collect_list(F.struct(F.lit("identifier").alias("kind"), "start", "end", "value"))).alias("learned")
    by_row = mentions.filter("not known").join(trusted_identifiers(mentions), "value").groupBy("row").agg(learned)
    return found.drop("mentions").join(by_row, "row", "left").select("doc_id", "known", F.coalesce("learned", F.expr("filter(known, k -> false)")).alias("learned"))


def written(found: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents of a folder: counts by kind, and where it stands."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    of_kind = lambda kind: F.filter("known", lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(written(F.col("known")), 256).alias("base_sha256"), written(F.concat("known", "learned")).alias("spans"))
