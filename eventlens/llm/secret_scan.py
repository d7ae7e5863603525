"""Finding secrets in texts, scanning each text once however often it is stored.

Every version of every file is addressed by a hash of its content, its blob. A ledger remembers which blobs
each version of each rule has seen and what it found there. A scan reads only the pairs of blob and rule that
the ledger lacks, adds them, and joins the findings to all paths that hold the blob. So a new version of one
rule reads every blob once more for that rule alone, and new files with old content cost a hash.

An entry stands for itself. A scan that dies half way leaves only whole entries; the next one adds the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.staging import staged
from eventlens.session import scratch_path


class Rule(NamedTuple):
    """A kind of secret. Matches whose group, or whole if there is none, is shorter than ``least`` are no secrets."""

    name: str
    pattern: str
    least: int
    version: int = 1


RULES = [
    Rule("assign", r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24),
]

SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
ENTRY = pa.schema([("blob", pa.binary()), ("rule", pa.string()), ("version", pa.int32()), ("spans", SPANS)])
LEDGER = "blob binary, rule string, version int, spans array<struct<start: int, end: int>>"


def blob_of(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def read_ledger(spark: SparkSession, path: str, rules: list[Rule]) -> DataFrame:
    """The ledger's entries for ``rules``, with ``number``, the rule's place in the list."""
    number = F.array_position(F.lit([f"{r.version}:{r.name}" for r in rules]), F.concat_ws(":", "version", "rule"))
    return spark.read.schema(LEDGER).parquet(path).withColumn("number", number).filter("number > 0")


def scan_unseen(texts: DataFrame, ledger: str, rules: list[Rule] = RULES) -> None:
    """Scan what the ledger lacks of the column ``text`` and add it."""
    spark = texts.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(ledger)
    seen = read_ledger(spark, ledger, rules).groupBy("blob").agg(F.collect_set("number").alias("seen"))
    blobs = texts.select(blob_of(texts["text"]).alias("blob"), F.coalesce("text", F.lit("")).alias("text")).dropDuplicates(["blob"])
    every = F.lit([*range(1, len(rules) + 1)]).cast("array<bigint>")
    unseen = F.array_except(every, F.coalesce("seen", F.array().cast("array<bigint>"))).alias("unseen")
    waiting = blobs.join(seen, "blob", "left").select("blob", "text", unseen).filter(F.size("unseen") > 0)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [re.compile(rule.pattern) for rule in rules]
        for batch in batches:
            entries = []
            for blob, text, numbers in zip(batch["blob"].to_pylist(), batch["text"], batch["unseen"].to_pylist()):
                text = text.as_py()
                for number in numbers:
                    rule, pattern = rules[number - 1], patterns[number - 1]
                    spans = [{"start": m.start(), "end": m.end()} for m in pattern.finditer(text) if len(m[pattern.groups]) >= rule.least]
                    entries.append({"blob": blob, "rule": rule.name, "version": rule.version, "spans": spans})
            yield pa.RecordBatch.from_pylist(entries, ENTRY)

    waiting.mapInArrow(scan, LEDGER).write.mode("append").parquet(ledger)


def find_secrets(docs: DataFrame, ledger: str, rules: list[Rule] = RULES) -> DataFrame:
    """Secrets in documents (doc_id, text), kept in the ledger at the path ``ledger``.

    Returns one row per document: doc_id, blob, and ``secrets``, an array of start, number (the rule's place),
    end and rule, in this order; places count code points, ``end`` is the first after the secret. Null texts
    count as empty. Repeated rows, null ids and several versions with one id are all returned. An empty
    table gives an empty result. The ledger may hold other corpora and older versions of the rules.
    """
    scan_unseen(docs, ledger, rules)
    entries = read_ledger(docs.sparkSession, ledger, rules)
    marked = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), F.col("number"), s["end"].alias("end"), F.col("rule")))
    # Two scans at once may store an entry twice; equal ones count once.
    found = entries.groupBy("blob").agg(F.sort_array(F.flatten(F.collect_set(marked))).alias("secrets"))
    # Joined as a table of its own, the findings leave Spark free to split a text with very many paths.
    return docs.select("doc_id", blob_of(docs["text"]).alias("blob")).join(staged(found, "secrets"), "blob").select("doc_id", "blob", "secrets")


def secret_spans(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Secrets in all documents of a folder's ``documents`` table, counted by kind and listed as kind:start:end.

    Without ``ledger`` a new one is begun in the shared checkpoint folder.
    """
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"), ledger or scratch_path(spark, "secret_ledger"))
    kinds = F.transform("secrets", lambda s: s["rule"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, rule.name))).cast("long").alias(f"n_{rule.name}") for rule in RULES]
    listed = F.concat_ws(",", F.transform("secrets", lambda s: F.concat_ws(":", s["rule"], s["start"], s["end"])))
    return found.select("doc_id", *counts, F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))
