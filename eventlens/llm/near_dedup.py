"""Near-duplicate documents by MinHash with banding.

Every document is the set of its runs of a few words. Many universal hash functions each keep their minimum over
the set; documents that agree on all minima of one band fall into a shared bucket. One bit of every minimum
makes up a document's signature. Documents of a bucket whose signatures agree well enough are candidates, and
candidates that hang together form a neighbourhood. Full sets are compared within neighbourhoods, and those
that are similar enough are linked. The components of the links are the groups of near copies.

Large neighbourhoods are cut into blocks. Each is first compared within itself and with the neighbourhood's
first document, which settles groups of similar texts in one reading. Only documents that this leaves apart
from the first one are compared with all blocks. Documents with the same set are compared once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.components import connected_components
from eventlens.llm.exact_dedup import LOWER, UPPER
from eventlens.llm.staging import document_key, keep_documents, staged
from eventlens.llm.words import joined, run_hashes, split_words, word_hashes

#: At a similarity of 0.8 a pair shares no bucket with a probability of 5e-7.
BANDS, BAND_ROWS = 48, 6
SIMILARITY = 80
#: Words in a shingle. Scattered changes touch few pairs of words, so pairs also link texts that differ in many places.
SHINGLE_WORDS, PAIR = 5, 2
#: Shingles and documents in one block of a neighbourhood at most, on average. Comparing blocks takes memory for
#: their shingles and for the square of their documents.
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 300_000, 1000
#: Documents of a bucket whose signatures are compared with each other. In larger buckets all are candidates.
BUCKET = 1000
#: Standard deviations by which signatures may differ more than those of just similar sets do on average.
DOUBT = 5.5
FOLD = str.maketrans(UPPER, LOWER)


def shingles(text: str | None, length: int) -> np.ndarray:
    """Distinct hashes of the runs of ``length`` words; a shorter text is one run, an empty one none."""
    hashes = word_hashes(split_words((text or "").translate(FOLD)))
    return np.unique(run_hashes(hashes, min(length, len(hashes)))) if len(hashes) else hashes


class MinHash:
    """Universal hash functions on 32 bits and the keys of their bands."""

    def __init__(self, bands: int, rows: int, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.bands, self.rows = bands, rows
        self.factor = rng.integers(0, 1 << 31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.offset = rng.integers(0, 1 << 32, bands * rows, dtype=np.uint32)

    def sketch(self, items: np.ndarray) -> tuple[np.ndarray, bytes]:
        """A 64-bit key for each band, in which the band's number counts, and one mixed bit of every minimum."""
        short = (items >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.factor), (1 << 32) - 1, np.uint32)
        for start in range(0, len(short), 256):
            values = short[start : start + 256, None] * self.factor
            values += self.offset
            np.minimum(least, values.min(axis=0), out=least)
        table = least.astype(np.uint64).reshape(self.bands, self.rows)
        keys = np.arange(self.bands, dtype=np.uint64)
        for column in table.T:
            keys = joined(keys, column)
        marks = np.packbits((least * np.uint32(0x9E3779B1)) >> np.uint32(31)).tobytes()
        return keys.view(np.int64), marks.ljust(-(-len(marks) // 8) * 8, b"\0")


def most_differing(bits: int, percent: int) -> int:
    """Bits in which the signatures of sets that are ``percent`` % similar differ, but for a chance of 1 in 10 million."""
    differ = (1 - percent / 100) / 2
    return int(bits * differ + DOUBT * (bits * differ * (1 - differ)) ** 0.5)


def set_sketches(docs: DataFrame, length: int, bands: int, rows: int) -> DataFrame:
    """Per document: its number of shingles, a digest of the set, its band keys and signature; null for an empty set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        functions = MinHash(bands, rows)
        for batch in batches:
            sets = [shingles(text.as_py(), length) for text in batch.column(2)]
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            keys, marks = zip(*[functions.sketch(s) if len(s) else (None, None) for s in sets]) if sets else ((), ())
            columns = [batch.column(0), batch.column(1), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary())]
            columns += [pa.array(keys, pa.list_(pa.int64())), pa.array(marks, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key", "n_shingles", "digest", "keys", "marks"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    read = docs.select("doc_id", document_key(F.col("doc_id"), F.col("text")).alias("key"), "text")
    return read.mapInArrow(sketch, f"doc_id {kind}, key string, n_shingles long, digest binary, keys array<long>, marks binary")


def agreeing_rows(keys: np.ndarray, marks: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Pairs of rows that join all rows of a key whose marks differ in at most ``most`` bits; keys are sorted."""
    pairs, group = [], np.arange(len(keys))

    def root(row: int) -> int:
        while group[row] != row:
            row = group[row]
        return row

    first, apart = group.copy(), 1
    while len(first := first[: np.searchsorted(first, len(keys) - apart)]) and len(first := first[keys[first] == keys[first + apart]]):
        open_ = first[group[first] != group[first + apart]]
        near = open_[np.bitwise_count(marks[open_] ^ marks[open_ + apart]).sum(axis=1) <= most]
        for row in near.tolist():
            a, b = root(row), root(row + apart)
            if a != b:
                group[max(a, b)] = min(a, b)
                pairs.append((row, row + apart))
        while (group[group] != group).any():
            group[:] = group[group]
        apart += 1
    return pairs


def bucket_links(sets: DataFrame, most: int, bucket: int = BUCKET) -> DataFrame:
    """Edges that join sets of a shared bucket whose signatures differ in at most ``most`` bits.

    Buckets are sorted over all tasks, so a large one is spread over several. Buckets that are cut by the end of
    a task, or have more than ``bucket`` sets, are joined as a whole: each piece to its first set, then those.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, kept = set(), None

        def edges(keys: np.ndarray, nodes: np.ndarray, marks: np.ndarray) -> pa.RecordBatch:
            _, of_key, sizes = np.unique(keys, return_inverse=True, return_counts=True)
            loose = np.isin(keys, [*whole]) | (sizes[of_key] > bucket)
            tight, tight_nodes = keys[~loose], nodes[~loose]
            pairs = np.array(agreeing_rows(tight, marks[~loose], most), np.int64).reshape(-1, 2)
            pieces, start, piece = np.unique(keys[loose], return_index=True, return_inverse=True)
            heads = nodes[loose][start]
            u, v = np.concatenate([tight_nodes[pairs[:, 0]], nodes[loose], heads]), np.concatenate([tight_nodes[pairs[:, 1]], heads[piece], heads])
            of_head = pa.array([None] * (len(u) - len(pieces)) + pieces.tolist(), pa.int64())
            return pa.RecordBatch.from_arrays([of_head, pa.array(u, pa.int64()), pa.array(v, pa.int64())], ["bucket", "u", "v"])

        for batch in batches:
            if not len(batch):
                continue
            marks = np.frombuffer(b"".join(batch["marks"].to_pylist()), np.uint64).reshape(len(batch), -1)
            rows = batch["bucket"].to_numpy(), batch["node"].to_numpy(), marks
            if kept is None:
                whole.add(rows[0][0])
            else:
                rows = tuple(np.concatenate(both) for both in zip(kept, rows))
            last = np.searchsorted(rows[0], rows[0][-1])
            if len(rows[0]) - last > bucket:
                whole.add(rows[0][-1])
                last = len(rows[0])
            yield edges(*(column[:last] for column in rows))
            kept = tuple(column[last:] for column in rows)
        if kept is not None and len(kept[0]):
            whole.add(kept[0][0])
            yield edges(*kept)

    rows = sets.select(F.explode("keys").alias("bucket"), "node", "marks")
    dealt = rows.repartitionByRange("bucket", "node").sortWithinPartitions("bucket", "node")
    found = staged(dealt.mapInArrow(link, "bucket long, u long, v long"), "bucket_links")
    heads = found.filter("bucket is not null").select("bucket", "u")
    first = heads.groupBy("bucket").agg(F.min("u").alias("v"))
    return found.select("u", "v").unionByName(heads.join(first, "bucket").select("u", "v")).filter("u != v").distinct()


def linked_sets(sets: list[np.ndarray], second: np.ndarray | None, percent: int) -> np.ndarray:
    """Which sets are similar, as a matrix of booleans; with ``second``, only first against second ones."""
    sizes = np.array([len(s) for s in sets])
    items, ids = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.bincount(ids) > 1  # items of one set alone add to no intersection
    ids = np.where(shared, np.cumsum(shared) - 1, -1)[ids]
    owner = np.repeat(np.arange(len(sets)), sizes)[ids >= 0]
    ids = ids[ids >= 0]
    order = np.argsort(ids, kind="stable")
    ids, owner = ids[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), 4096):
        here = slice(*np.searchsorted(ids, [start, start + 4096]))
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[here], ids[here] - start] = 1
        common += has @ has.T
    near = 100 * common.astype(np.int64) >= percent * (sizes[:, None] + sizes - common.astype(np.int64))
    return near if second is None else near & (second[:, None] != second)


def spanning_links(near: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that join every component of a symmetric matrix of links, one fewer than it has members."""
    free = np.ones(len(near), bool)
    for start in range(len(near)):
        if free[start]:
            free[start], queue = False, [start]
            while queue:
                at = queue.pop()
                for found in np.flatnonzero(near[at] & free):
                    free[found] = False
                    queue.append(found)
                    yield at, found


def neighbourhood_blocks(members: DataFrame) -> DataFrame:
    """How many blocks each neighbourhood (component) is cut into."""
    blocks = F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS))
    return members.groupBy("component").agg(blocks.cast("int").alias("blocks"))


def compared(pairs: DataFrame, length: int, percent: int) -> DataFrame:
    """Links (u, v) that join the similar texts of each group (component, a, b).

    Texts of side 1 are compared with those of side 0 only; where there is one side, all with each other.
    """

    def compare(group: pa.Table) -> pa.Table:
        places = np.stack([group["node"].to_numpy(), group["side"].to_numpy()])
        sets = [shingles(text.as_py(), length) for text in group["text"]]
        side = places[1] if places[1].any() else None
        links = np.array([*spanning_links(linked_sets(sets, side, percent))], np.int64).reshape(-1, 2)
        return pa.table({"u": places[0][links[:, 0]], "v": places[0][links[:, 1]]})

    return pairs.select("node", "text", "side", "component", "a", "b").groupBy("component", "a", "b").applyInArrow(compare, "u long, v long")


def confirmed_links(docs: DataFrame, sets: DataFrame, neighbourhoods: DataFrame, length: int, percent: int) -> DataFrame:
    """Compare the full sets of each neighbourhood and return links that join its similar ones."""
    members = staged(sets.select("node", "key", "n_shingles").join(neighbourhoods, "node"), "neighbours")
    sizes = staged(neighbourhood_blocks(members), "neighbourhoods")
    placed = members.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    texts = docs.select(document_key(docs["doc_id"], docs["text"]).alias("key"), "text")
    # The join leaves rows dealt out by key, so dropping repeated rows moves nothing. Texts are moved here once.
    placed = staged(texts.join(placed, "key").dropDuplicates(["key"]), "neighbour_texts")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    first = F.col("node") == F.col("component")
    own = F.explode(F.when(first, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block")))
    links = staged(compared(placed.withColumns({"a": own, "b": F.lit(0), "side": F.lit(0)}), length, percent), "links")
    if sizes.filter("blocks > 1").isEmpty():
        return links

    parts = connected_components(links).withColumnRenamed("component", "part")
    others = placed.filter("blocks > 1 and node != component").select("node", "component", "n_shingles")
    strays = staged(others.join(parts, "node", "left").filter("part is null or part != component").drop("part"), "strays")
    strips = staged(neighbourhood_blocks(strays).withColumnRenamed("blocks", "strips"), "stray_blocks")
    strip = F.pmod(F.xxhash64("node", F.lit(1)), "strips").cast("int")
    met = placed.filter("blocks > 1").join(strips, "component")
    some = met.join(strays.select("node"), "node").withColumns({"a": strip, "side": F.lit(1)}).withColumn("b", every("blocks"))
    all_ = met.withColumns({"b": F.col("block"), "side": F.lit(0)}).withColumn("a", every("strips"))
    columns = ["node", "text", "side", "component", "a", "b"]
    return links.unionByName(compared(some.select(columns).unionByName(all_.select(columns)), length, percent))


def near_groups(docs: DataFrame, length: int = SHINGLE_WORDS, percent: int = SIMILARITY, bands: int = BANDS, rows: int = BAND_ROWS) -> DataFrame:
    """Group documents (doc_id, text) that links of at least ``percent`` % similarity connect.

    Returns one row per document: doc_id, n_shingles, component_id (the group's smallest doc_id), kept and
    the document's key. Words are compared with A-Z in lower case. A text shorter than a shingle is one shingle; null,
    empty and blank texts have none and are linked with nothing. A null doc_id ranks after all others. Of
    rows that repeat a doc_id, one is kept. An empty table gives an empty result.
    """
    sketches = staged(set_sketches(docs, length, bands, rows).withColumn("row", F.monotonically_increasing_id()), "set_sketches")
    by_set = sketches.filter("digest is not null").groupBy("digest")
    sets = staged(by_set.agg(F.min_by(F.struct("row", "key", "n_shingles", "keys", "marks"), "row").alias("s")).select("digest", F.col("s.row").alias("node"), F.col("s.key").alias("key"), F.col("s.n_shingles").alias("n_shingles"), F.col("s.keys").alias("keys"), F.col("s.marks").alias("marks")), "sets")
    neighbourhoods = connected_components(bucket_links(sets, most_differing(bands * rows, percent)))
    members = neighbourhoods.unionByName(neighbourhoods.select(F.col("component").alias("node"), "component").distinct())
    groups = connected_components(staged(confirmed_links(docs, sets, members, length, percent), "links"))
    named = sets.select("digest", "node").join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("part"))
    placed = staged(sketches.drop("keys", "marks").join(named, "digest", "left").withColumn("part", F.coalesce("part", -1 - F.col("row"))), "placed_documents")
    rank = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id"), F.col("row"))
    first = staged(placed.groupBy("part").agg(F.min(rank).alias("first")), "groups")
    return placed.join(first, "part").select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), (F.col("row") == F.col("first.row")).alias("kept"), "key"
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The documents with all their columns, of each group of near copies only the smallest doc_id."""
    return keep_documents(docs, near_groups(docs).filter("kept"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies, compared by word pairs, among all documents of a folder's ``documents`` table."""
    return near_groups(spark.read.parquet(f"{folder}/documents.parquet"), PAIR).drop("key")
