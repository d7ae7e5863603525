"""Mixing sources to target weights by pivotal dependent rounding.

A source that should supply 1.3 times its words starts with 1.3 copies of each document. Every document
gets the whole copy; the 0.3 is rounded. Documents are paired, and words move at random from one fraction
to the other until one of the two is whole; the other goes on with what is left. Each move keeps the
pair's sum of words, and each document's expected number of copies.

Rounding runs as a reduction tree: documents are dealt into small blocks, each block leaves one document
with a fraction, and these meet in the blocks of the next level. In the end one document per source is
rounded alone, so a source misses its target by less than one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.llm.staging import document_key, fresh_name, staged

#: Weights that the sources take in turn, in the order of their names.
WEIGHTS = (3.0, 1.0, 2.0)
#: The mix's size as a share of all words, and the most copies that a source may supply of itself.
TOTAL_SHARE, MOST_COPIES = 1.5, 2.0
#: Documents rounded together in one block of the tree.
FAN_IN = 64
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total_share: float, most_copies: float) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources share the total by weight; one that would exceed ``most_copies`` times its size stops there,
    and the rest is shared again. With sources in the order in which they fill up, the final rate per unit
    of weight is the largest of the rates that remain after each of them.
    """
    by_name, everything = Window.orderBy(F.asc_nulls_last("source")), Window.partitionBy()
    cap, weight = F.col("source_size") * most_copies, F.col("weight")
    before = Window.orderBy(F.col("source_size") / weight, F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    left = F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
    rated = weighed.withColumn("rate", left / (F.sum(weight).over(everything) - F.coalesce(F.sum(weight).over(before), F.lit(0.0))))
    return rated.withColumn("target", F.least(cap, F.max("rate").over(everything) * weight)).drop("rate", "weight")


def uniform(*of: Column) -> Column:
    """A number from 0 to 1, the same for the same values."""
    return F.pmod(F.xxhash64(*of), F.lit(1 << 52)) / float(1 << 52)


def settle(carry: Column, other: Column, draw: Column) -> Column:
    """Move words between the fractions of two documents until one is whole.

    Returns the whole one as ``done`` (its fraction is 0 or 1) and the other as ``carry``.
    """
    up = lambda doc: (1 - doc["part"]) * doc["size"]
    down = lambda doc: doc["part"] * doc["size"]
    to_carry, to_other = F.least(up(carry), down(other)), F.least(down(carry), up(other))

    def having(doc: Column, part: Column) -> Column:
        return doc.withField("part", F.greatest(F.lit(0.0), F.least(F.lit(1.0), part)))

    def outcome(done: Column, whole: float, rest: Column, part: Column) -> Column:
        return F.struct(having(done, F.lit(whole)).alias("done"), having(rest, part).alias("carry"))

    gains = F.when(up(carry) <= down(other), outcome(carry, 1.0, other, other["part"] - to_carry / other["size"])).otherwise(
        outcome(other, 0.0, carry, carry["part"] + to_carry / carry["size"])
    )
    gives = F.when(down(carry) <= up(other), outcome(carry, 0.0, other, other["part"] + to_other / other["size"])).otherwise(
        outcome(other, 1.0, carry, carry["part"] - to_other / carry["size"])
    )
    return F.when(draw * (to_carry + to_other) < to_other, gains).otherwise(gives)


def round_block(docs: Column, seed: int) -> Column:
    """Round an array of documents: ``done`` holds the whole ones, ``carry`` the last, still fractional."""

    def step(state: Column, doc: Column) -> Column:
        pair = settle(state["carry"], doc, uniform(F.lit(seed), state["carry"]["mark"], doc["mark"]))
        return F.struct(F.concat(state["done"], F.array(pair["done"])).alias("done"), pair["carry"].alias("carry"))

    start = F.struct(F.slice(docs, 1, 0).alias("done"), F.element_at(docs, 1).alias("carry"))
    return F.aggregate(F.slice(docs, 2, F.size(docs)), start, step)


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most_copies: float = MOST_COPIES,
    seed: int = 7,
) -> DataFrame:
    """Decide how often the mix takes each document (doc_id, text, source).

    Returns one row per document: doc_id, key, size in words, source, source_size, target (words wanted
    from its source), copies and taken (words taken). Null texts have no words; documents without words are
    taken once if their source supplies at least one copy of itself. Null is a source of its own. Draws
    depend on ids, texts and ``seed`` only, so reruns agree. An empty table gives an empty result.
    """
    listed = staged(
        docs.select(
            docs["doc_id"],
            document_key(docs["doc_id"], docs["text"]).alias("key"),
            docs["source"],
            F.coalesce(F.regexp_count(docs["text"], F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "document_sizes",
    )
    sums = listed.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    rates = staged(source_targets(sums, weights, total_share, most_copies), "source_targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    blocks = F.ceil(F.col("docs") / FAN_IN).cast("long")
    rated = listed.join(rates.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        *listed.columns, "source_size", "target", F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("part"), blocks.alias("blocks")
    )
    of_source = ["source", "source_size", "target", "whole"]
    mark = F.xxhash64(F.lit(seed), "key")
    document = F.struct(mark.alias("mark"), "key", "doc_id", F.col("size"), F.col("part"))
    level = rated.filter("size > 0").select(*of_source, F.pmod(mark, F.col("blocks")).alias("block"), document.alias("doc"))

    most = rates.agg(F.max("docs")).first()[0] or 0
    depth, blocks_left = 1, -(-most // FAN_IN)
    while blocks_left > 1:
        depth, blocks_left = depth + 1, -(-blocks_left // FAN_IN)
    rounded = []
    for height in range(depth):
        done = staged(
            level.groupBy(*of_source, "block").agg(F.array_sort(F.collect_list("doc")).alias("docs"))
            .select(*of_source, "block", round_block(F.col("docs"), seed + height).alias("r")).select(*of_source, "block", "r.*"),
            "rounded_blocks",
        )
        rounded.append(done.select(*of_source, F.explode("done").alias("doc")))
        level = done.select(*of_source, F.floor(F.col("block") / FAN_IN).alias("block"), F.col("carry").alias("doc"))
    alone = uniform(F.lit(seed + depth), F.col("doc.mark")) < F.col("doc.part")
    result = level.select(*of_source, F.col("doc").withField("part", alone.cast("double")).alias("doc"))
    for more in rounded:
        result = result.unionByName(more)
    empty = rated.filter("size = 0").select(*of_source, document.withField("part", F.lit(0.0)).alias("doc"))
    copies = (F.col("whole") + F.col("doc.part")).cast("int")
    return result.unionByName(empty).select(
        "doc.doc_id", "doc.key", "doc.size", "source", "source_size", "target", copies.alias("copies"), (copies * F.col("doc.size")).alias("taken")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document with all its columns, as often as it is taken.

    Of rows that repeat id, text and source, one stands for all and is taken as often as they are together.
    """
    key, source, times, copy = (fresh_name(docs, wish) for wish in ("document_key", "of_source", "copies", "copy"))
    taken = mix_sources(docs).filter("copies > 0").groupBy(F.col("key").alias(key), F.col("source").alias(source)).agg(F.sum("copies").cast("int").alias(times))
    keyed = docs.withColumn(key, document_key(docs["doc_id"], docs["text"])).withColumn(source, docs["source"])
    both = keyed.alias("d").join(taken.alias("t"), (F.col(f"d.{key}") == F.col(f"t.{key}")) & F.col(f"d.{source}").eqNullSafe(F.col(f"t.{source}")))
    once = both.select("d.*", times).dropDuplicates([key, source])
    return once.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(times)))).select(*docs.columns)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix to the standard weights takes each document of a folder's ``documents`` table."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet")).drop("key")
