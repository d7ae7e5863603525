"""Scoring documents for toxicity with a learned lexicon that tolerates misspellings.

The lexicon holds beginnings of words that labelled toxic documents use far more often than others, short words
as a whole, and in scripts without spaces any run of letters. Its
trie is intersected with a Levenshtein automaton: each state is a set of places in the trie with the edits
spent so far, so a word is looked up letter by letter, and most words end after a few. Finds add up within a
window of words, apart for exact and misspelled terms and for terms of either kind inside quotations, as
someone who quotes abuse need not be abusive. A mark without a partner nearby quotes nothing. A logistic regression turns these sums into a score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled documents that the model is fitted to at most.
FIT_ROWS = 12_000
#: Letters in a beginning of a word; from MISSPELLED letters on, one edit is allowed.
SHORTEST, LONGEST, MISSPELLED = 4, 10, 5
#: Ends a term that is a whole word, as words with fewer than SHORTEST letters are.
END = " "
#: Scripts without spaces between words: Thai, Lao, Myanmar, Khmer, kana and Han. Terms start anywhere, with two letters or more.
UNSPACED = "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff]"
#: How surprising a term's use in toxic documents must be, as a log-likelihood ratio.
SURPRISE = 22.0
#: Words over which finds add up.
WINDOW = 50
#: Words that a quotation has at most.
QUOTED_WORDS = 50
WORD = re.compile(r"[^\W_]+")
_UNSPACED = re.compile(UNSPACED)


def quotation(opening: str, closing: str, marks: str) -> str:
    """A pattern for at most QUOTED_WORDS words between two marks, with none of ``marks`` among them."""
    gap = rf"(?:_|[^\w{marks}])"
    return rf"{opening}{gap}*+(?:[^\W_]++{gap}++){{0,{QUOTED_WORDS - 1}}}+[^\W_]*+{closing}"


#: A straight mark opens before a word or after a space, and closes elsewhere; so the sign for inches opens nothing.
QUOTATION = re.compile("|".join([
    quotation(r'"(?:(?<!\S")|(?<!\w")(?=\w))', r'"(?!\w)(?:(?!\S)|(?<=\S"))', '"'),
    quotation("“", "”", "“”"),
    quotation("„", "[“”]", "„“”"),
    quotation("«", "»", "«»"),
    quotation(r"»(?<!\S»)(?=\S)", "«", "«»"),
    quotation(r"”(?<!\S”)(?=\S)", "”", "“”"),
]))


@dataclass
class TermAutomaton:
    """Finds the terms that a word begins with, exactly or with one edit.

    A state is a set of (trie node, edits); states and steps are made when first needed.
    """

    weights: dict[str, float]
    nodes: list[dict[str, int]] = field(default_factory=lambda: [{}])
    ends: dict[int, tuple[float, int]] = field(default_factory=dict)

    def __post_init__(self):
        for term, weight in self.weights.items():
            node = 0
            for letter in term:
                if letter not in self.nodes[node]:
                    self.nodes.append({})
                    self.nodes[node][letter] = len(self.nodes) - 1
                node = self.nodes[node][letter]
            self.ends[node] = weight, len(term)
        self.states: dict[frozenset, int] = {}
        self.places: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.found: list[tuple[float, float]] = []
        self.start = self.state({(0, 0)})

    def state(self, places: set[tuple[int, int]]) -> int:
        """The number of a set of places, with those added that skip a letter of a term."""
        places = frozenset(places | {(child, 1) for node, edits in places if not edits for child in self.nodes[node].values()})
        if places not in self.states:
            self.states[places] = len(self.places)
            self.places.append(places)
            self.steps.append({})
            exact = max((self.ends[n][0] for n, e in places if not e and n in self.ends), default=0.0)
            close = max((self.ends[n][0] for n, e in places if e and n in self.ends and self.ends[n][1] >= MISSPELLED), default=0.0)
            self.found.append((exact, close))
        return self.states[places]

    def step(self, state: int, letter: str) -> int:
        after = set()
        for node, edits in self.places[state]:
            children = self.nodes[node]
            if letter in children:
                after.add((children[letter], edits))
            if not edits:
                after.add((node, 1))  # a letter too many
                after.update((child, 1) for child in children.values())  # another letter
        self.steps[state][letter] = found = self.state(after)
        return found

    def look_up(self, word: str) -> tuple[float, float]:
        """The largest weight of the terms that the word begins with, and of those within one edit.

        In a script without spaces, terms may begin at any letter.
        """
        found = [self.look_up_start(word)]
        found += [self.look_up_start(word[m.start() : m.start() + LONGEST + 1]) for m in _UNSPACED.finditer(word, 1)]
        exact, close = map(max, zip(*found))
        return exact, 0.0 if exact else close

    def look_up_start(self, word: str) -> tuple[float, float]:
        state, exact, close = self.start, 0.0, 0.0
        for letter in word + END:
            following = self.steps[state].get(letter)
            state = self.step(state, letter) if following is None else following
            if not self.places[state]:
                break
            found = self.found[state]
            exact, close = max(exact, found[0]), max(close, found[1])
        return exact, close


def passages(text: str) -> Iterator[tuple[str, bool]]:
    """The text in pieces, each with whether it is a quotation."""
    end = 0
    for match in QUOTATION.finditer(text):
        yield text[end : match.start()], False
        yield match[0], True
        end = match.end()
    yield text[end:], False


def features(text: str | None, terms: TermAutomaton, known: dict[str, tuple[float, float]]) -> list[float]:
    """Largest sums within a window for exact, misspelled and quoted terms, and exact finds in the text."""
    hits, at = [], 0
    for passage, quoted in passages((text or "").lower()):
        for word in WORD.findall(passage):
            at += 1
            found = known.get(word)
            if found is None:
                found = known[word] = terms.look_up(word)
            if found[0] or found[1]:
                hits.append((at, *((0.0, 0.0, max(found)) if quoted else (*found, 0.0))))
    if not hits:
        return [0.0] * 4
    table = np.array(hits)
    sums = np.vstack([np.zeros(3), np.cumsum(table[:, 1:], axis=0)])
    first = np.searchsorted(table[:, 0], table[:, 0] - WINDOW, side="right")
    return [*np.log1p((sums[1:] - sums[first]).max(axis=0)).tolist(), float(np.log1p((table[:, 1] > 0).sum()))]


def feature_rows(texts: pa.Array, terms: TermAutomaton, known: dict) -> np.ndarray:
    if len(known) > 500_000:  # words are looked up again rather than kept without end
        known.clear()
    return np.array([features(text.as_py(), terms, known) for text in texts]).reshape(-1, 4)


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    factors: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(rows @ self.factors[1:] + self.factors[0], -30, 30)))


def log_likelihood_ratio(toxic: Column, clean: Column, all_toxic: int, all_clean: int) -> Column:
    """How far a term's documents depart from the labels' overall shares."""
    total = toxic + clean
    part = lambda n, share: F.when(n > 0, n * F.log(n / (total * share))).otherwise(0.0)
    return 2 * (part(toxic, all_toxic / (all_toxic + all_clean)) + part(clean, all_clean / (all_toxic + all_clean)))


def term_starts(word: Column) -> Column:
    """The terms that a word may stand for: its beginnings, itself if it is short, or runs of letters if its script has no spaces."""
    upto = lambda shortest, rest: F.transform(F.sequence(F.lit(shortest), F.least(F.length(rest), F.lit(LONGEST))), lambda n: F.left(rest, n))
    runs = F.flatten(F.transform(F.sequence(F.lit(1), F.length(word) - 1), lambda at: upto(2, F.substring(word, at, F.lit(LONGEST)))))
    unspaced = word.rlike(UNSPACED) & (F.length(word) > 1)
    return F.when(unspaced, runs).when(F.length(word) < SHORTEST, F.array(F.concat(word, F.lit(END)))).otherwise(upto(SHORTEST, word))


def learn_terms(sample: DataFrame, all_toxic: int, all_clean: int) -> dict[str, float]:
    """Terms that toxic documents favour, with their log-odds; the sample's size bounds their number."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    starts = F.array_distinct(F.flatten(F.transform(words, term_starts)))
    counts = sample.select("toxic", F.explode(starts).alias("term")).groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    odds = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * (all_clean / all_toxic))
    surprise = log_likelihood_ratio(F.col("toxic"), F.col("clean"), all_toxic, all_clean)
    best = counts.select("term", odds.alias("odds")).filter((odds > 1) & (surprise >= SURPRISE))
    found = {r.term: r.odds for r in best.collect()}
    # Where a longer beginning occurs in the same documents, the shorter one says no more and would match other words.
    implied = {term[:n] for term, odds in found.items() for n in range(SHORTEST, len(term)) if found.get(term[:n]) == odds}
    return {term: odds for term, odds in found.items() if term not in implied}


def fit_logistic(rows: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, the constant first, by Newton's method."""
    table = np.hstack([np.ones((len(rows), 1)), rows])
    factors, penalty = np.zeros(table.shape[1]), np.diag([1e-3, *[ridge] * rows.shape[1]])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(table @ factors, -30, 30)))
        slope = table.T @ (labels - chance) - penalty @ factors
        step = np.linalg.solve((table * (chance * (1 - chance))[:, None]).T @ table + penalty, slope)
        factors += step
        if np.abs(step).max() < 1e-8:
            break
    return factors


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit lexicon and weights to at most FIT_ROWS labelled documents, chosen by a hash of their ids.

    ``labels`` has doc_id and toxic (0 or 1); rows without either are not used. Without toxic documents the
    model scores every text near zero.
    """
    usable = labels.filter("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").persist()
    shares = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = shares.get(1, 0), shares.get(0, 0)
    weights = learn_terms(sample, toxic, clean) if toxic and clean else {}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, known = TermAutomaton(weights), {}
        for batch in batches:
            rows = feature_rows(batch["text"], terms, known)
            yield pa.RecordBatch.from_arrays([batch["toxic"].cast(pa.int32()), pa.array([*rows], pa.list_(pa.float64()))], ["toxic", "row"])

    seen = sample.mapInArrow(measure, "toxic int, row array<double>").toArrow().to_pydict() if toxic else {"row": [], "toxic": []}
    sample.unpersist()
    if not weights:
        return ToxicityModel({}, np.array([np.log((toxic + 0.5) / (clean + toxic + 1e3)), 0, 0, 0, 0]))
    return ToxicityModel(weights, fit_logistic(np.array(seen["row"]), np.array(seen["toxic"])))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Columns doc_id and score, from 0 to 1, for every document (doc_id, text).

    Whole texts are read. Null and empty texts and those without terms get the model's lowest scores;
    repeated rows get equal ones. An empty table gives an empty result.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, known = TermAutomaton(model.weights), {}
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.scores(feature_rows(batch["text"], terms, known)))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The documents with all their columns whose score is below ``limit``."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, known = TermAutomaton(model.weights), {}
        for batch in batches:
            yield batch.filter(pa.array(model.scores(feature_rows(batch["text"], terms, known)) < limit))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning, to measure what was learned: one in five."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxic_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents of a folder, learned from the ``labels`` of those not held out."""
    docs, labels = (spark.read.parquet(f"{folder}/{table}.parquet") for table in ("documents", "labels"))
    scored = score_documents(docs, fit_toxicity(docs, labels.filter(~held_out(labels["doc_id"]))))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
