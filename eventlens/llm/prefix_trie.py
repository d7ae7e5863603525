"""What conversations share from their start on, as a trie of turns.

Conversations that begin with the same turns run through the same nodes. A prefix is named by its length
and 128 bits that sum up hashes of its turns and their positions, so prefixes come from running sums and
no conversation is walked as a whole.

Facts about subtrees come from an Euler tour: each node has an arc that enters it and one that leaves it,
and every arc knows the next. List ranking finds each arc's place on the tour: in every round, arcs that
draw heads absorb a next arc that drew tails, until a short list is left; then places are handed back in
reverse. A subtree is a stretch of the tour, so its totals are differences of prefix sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.staging import staged
from eventlens.llm.words import WORD
from eventlens.operators.ordered import ordered_index

MARKS = ["m0", "m1", "m2", "m3"]
BLOCK = 1 << 16
#: Arcs that one task ranks by following them; longer lists are shortened first.
SHORT_LIST = 50_000
#: Conversation ids joined into one text before they are hashed.
ID_RUN = 512


def turn_marks(depth: Column, content: Column) -> list[Column]:
    """Four numbers of 32 bits for a turn's content at its position."""
    digest = F.sha2(F.concat_ws(":", depth, content), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(len(MARKS))]


def running_sums(rows: DataFrame, groups: list[str], index: str, values: list[str], block: int = BLOCK) -> DataFrame:
    """``rows`` with each value replaced by its sum up to the row, by ``index`` within each group.

    Sums run within blocks of the index; the blocks' totals, one row each, give what lies before them.
    """
    placed = rows.withColumn("block", F.floor(F.col(index) / block))
    earlier = Window.partitionBy(*groups).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy(*groups, "block").agg(*[F.sum(v).alias(v) for v in values])
    before = totals.select(*groups, "block", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"{v}_before") for v in values])
    upto = Window.partitionBy(*groups, "block").orderBy(index).rowsBetween(Window.unboundedPreceding, 0)
    rest = [c for c in rows.columns if c not in values]
    within = placed.select(*rest, "block", *[F.sum(v).over(upto).alias(v) for v in values])
    return within.join(before, [*groups, "block"]).select(*rest, *[(F.col(v) + F.col(f"{v}_before")).alias(v) for v in values])


def prefixes(turns: DataFrame) -> DataFrame:
    """Per conversation and turn: the prefix that it ends, the one before it, and the turn's words."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    light = turns.select("conv_id", "turn", content.alias("content"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    placed = ordered_index(light, ["conv_id"], ["turn", "content"], "depth")
    own = [f"own_{m}" for m in MARKS]
    marked = placed.select("conv_id", "depth", "words", *[c.alias(o) for o, c in zip(own, turn_marks(F.col("depth"), F.col("content")))])
    summed = running_sums(marked.select("*", *[F.col(o).alias(m) for o, m in zip(own, MARKS)]), ["conv_id"], "depth", MARKS)
    before = F.struct((F.col("depth") - 1).alias("depth"), *[(F.col(m) - F.col(o)).alias(m) for o, m in zip(own, MARKS)])
    return summed.select("conv_id", "words", F.struct("depth", *MARKS).alias("prefix"), before.alias("before"))


def list_digests(ends: DataFrame) -> DataFrame:
    """Per prefix, the SHA-256 of its conversations' ids in order, joined by commas.

    Ids are first joined in short runs, wherever they lie, so a prefix that very many conversations end
    with is read as few rows.
    """
    order = ["prefix", "conv_id"]
    run = F.floor(F.monotonically_increasing_id() / ID_RUN).alias("run")
    sorted_ = ends.repartitionByRange(*order).sortWithinPartitions(*order).select("*", run)
    ids = F.concat_ws(",", F.sort_array(F.collect_list("conv_id")).cast("array<string>"))
    runs = sorted_.groupBy("prefix", "run").agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, state, kind = None, None, None
        for batch in batches:
            done, kind = [], batch.schema.field("prefix")
            for prefix, ids in zip(batch["prefix"].to_pylist(), batch["ids"].to_pylist()):
                if prefix == at:
                    state.update(b"," + ids.encode())
                    continue
                if at is not None:
                    done.append((at, state.hexdigest()))
                at, state = prefix, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], kind.type), pa.array([d for _, d in done], pa.string())], ["prefix", "ends_sha256"])
        if at is not None:
            yield pa.RecordBatch.from_arrays([pa.array([at], kind.type), pa.array([state.hexdigest()])], ["prefix", "ends_sha256"])

    dealt = runs.repartition("prefix").sortWithinPartitions("prefix", "run").select("prefix", "ids")
    return dealt.mapInArrow(digest, f"prefix {ends.schema['prefix'].dataType.simpleString()}, ends_sha256 string")


def tour_arcs(nodes: DataFrame, children: DataFrame) -> DataFrame:
    """The Euler tour as arcs and the arc that follows each; the root's exit is followed by -1.

    Node n is entered by arc 2n and left by 2n + 1. ``children`` has each node's place among its siblings.
    """
    enter, leave = lambda n: F.col(n) * 2, lambda n: F.col(n) * 2 + 1
    arc = lambda a, b: (a.alias("arc"), b.alias("next"))
    down = children.filter("place = 1").select(*arc(enter("parent"), enter("node")))
    turn = nodes.filter("n_children = 0").select(*arc(enter("node"), leave("node")))
    sibling = children.select("parent", (F.col("place") - 1).alias("place"), F.col("node").alias("sibling"))
    onward = children.join(sibling, ["parent", "place"], "left").select(*arc(leave("node"), F.coalesce(enter("sibling"), leave("parent"))))
    end = nodes.filter("prefix.depth = 0").select(*arc(leave("node"), F.lit(-1).cast("long")))
    return down.unionByName(turn).unionByName(onward).unionByName(end)


def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of a short list's arcs, all in one task."""
    links = {arc: (after, length) for b in batches for arc, after, length in zip(*(b[c].to_pylist() for c in ("arc", "next", "length")))}
    heads, place, places = links.keys() - {after for after, _ in links.values()}, 0, []
    at = heads.pop() if heads else None
    while at in links:
        places.append((at, place))
        at, place = links[at][0], place + links[at][1]
    yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in places], pa.int64()) for k in (0, 1)], ["arc", "place"])


def list_places(arcs: DataFrame, short: int = SHORT_LIST) -> DataFrame:
    """Each arc's place, from 0, in the list that ``next`` makes of the arcs."""
    links, rounds = staged(arcs.select("arc", "next", F.lit(1).cast("long").alias("length")), "arcs"), []
    while links.count() > short:
        heads = F.xxhash64("arc", F.lit(len(rounds))).bitwiseAND(1) == 0
        tail = links.filter(~heads).select(F.col("arc").alias("tail"), F.col("next").alias("after"), F.col("length").alias("more"))
        met = links.filter(heads).join(tail, F.col("next") == F.col("tail"), "full")
        both = F.col("arc").isNotNull() & F.col("tail").isNotNull()
        shorter = staged(
            met.select(
                F.coalesce("arc", "tail").alias("arc"),
                F.coalesce("after", "next").alias("next"),
                (F.coalesce("length", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("length"),
                F.when(both, F.col("tail")).alias("absorbed"),
                F.col("length").alias("offset"),
            ),
            "shorter_list",
        )
        rounds.append(shorter.filter("absorbed is not null").select("arc", "absorbed", "offset"))
        links = shorter.select("arc", "next", "length")
    places = staged(links.coalesce(1).mapInArrow(follow, "arc long, place long"), "places")
    for absorbed in reversed(rounds):
        found = absorbed.join(places, "arc").select(F.col("absorbed").alias("arc"), (F.col("place") + F.col("offset")).alias("place"))
        places = staged(places.unionByName(found), "places")
    return places


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, short: int = SHORT_LIST) -> DataFrame:
    """The trie of all conversations' first turns, from ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) adds conversations that may have no turns. Returns one row per node: conv_id
    (its smallest conversation), depth, parent_conv_id, n_convs, n_children, n_leaves (childless nodes in its
    subtree), saved_tokens (words that need no second reading if each node of the subtree is read once) and
    ends_sha256 (hash of the ids of conversations that end there).

    Turns are ordered by ``turn``, null first, and where it is equal by a hash of their content; repeated rows
    are turns of their own. A null role or text counts as empty. Rows without conv_id are left out. Without
    conversations the result is empty, otherwise it has a root of depth 0.
    """
    turns = turns.filter("conv_id is not null")
    known = turns.select("conv_id")
    if conversations is not None:
        known = known.unionByName(conversations.filter("conv_id is not null").select("conv_id"))
    members = staged(prefixes(turns), "prefixes")
    kind = members.schema["prefix"].dataType.simpleString()
    root = F.struct(*[F.lit(0).cast("long").alias(c) for c in ("depth", *MARKS)]).cast(kind)
    last = members.groupBy("conv_id").agg(F.max("prefix").alias("prefix"))
    ends = staged(known.distinct().join(last, "conv_id", "left").select("conv_id", F.coalesce("prefix", root).alias("prefix")), "ends")

    convs = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")]
    inner = members.groupBy("prefix").agg(*convs, F.first("words").alias("words"), F.first("before").alias("before"))
    top = ends.agg(*convs).filter("n_convs > 0").select(root.alias("prefix"), "conv_id", "n_convs", F.lit(0).cast("long").alias("words"), F.lit(None).cast(kind).alias("before"))
    named = staged(inner.unionByName(top).withColumn("node", F.monotonically_increasing_id()), "nodes")
    above = named.select(F.col("prefix").alias("before"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    linked = staged(named.join(above, "before", "left").drop("before"), "linked_nodes")
    counts = linked.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = staged(linked.join(counts, "node", "left").fillna(0, ["n_children"]), "counted_nodes")

    children = staged(ordered_index(nodes.filter("parent is not null").select("parent", "conv_id", "node"), ["parent"], ["conv_id"], "place"), "children")
    places = list_places(tour_arcs(nodes, children), short)
    saved = (F.col("n_convs") - 1) * F.col("words")
    worth = nodes.select("node", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("leaf"), saved.alias("saved"))
    enters = F.col("arc") % 2 == 0
    arcs = places.select("place", F.floor(F.col("arc") / 2).alias("node"), enters.alias("enters")).join(worth, "node")
    steps = arcs.select("node", "place", "enters", *[F.when(F.col("enters"), F.col(v)).otherwise(0).alias(v) for v in ("leaf", "saved")], F.col("leaf").alias("own_leaf"), F.col("saved").alias("own_saved"))
    sums = running_sums(steps, [], "place", ["leaf", "saved"])
    # What the tour has gathered when it leaves a node, less what it had before it came.
    within = lambda v: F.sum(F.when(F.col("enters"), F.col(f"own_{v}") - F.col(v)).otherwise(F.col(v)))
    subtrees = sums.groupBy("node").agg(within("leaf").alias("n_leaves"), within("saved").alias("saved_tokens"))
    none = F.lit(hashlib.sha256().hexdigest())
    return nodes.join(subtrees, "node").join(list_digests(ends), "prefix", "left").select(
        "conv_id", F.col("prefix.depth").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", none).alias("ends_sha256")
    )
