"""The trie of conversations that begin alike, with totals over each subtree.

A conversation's first ``d`` turns are named by a hash that combines one hash per
turn and position, so names come from a running aggregate, however long a
conversation is. Equal names make one node, whose parent has one turn less.

Totals over subtrees come from a centroid decomposition of the forest of parent
edges. A component is split at its centroid, the lowest node with at least half
of the component's turns below it. The total below the centroid is added to each
node on the path from there to the component's top; what is left above and each
subtree below are split in turn. So each node is part of few components even
where one conversation is as long as all others together. Components of at most
``most_nodes`` nodes finish within a task, many at a time; larger ones are split by
Spark, one level per round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.scan import Running, keyed_scan, running_count, running_max, running_min

#: Turns whose numbers fall into one range of this length are scanned together.
TURNS_AT_ONCE = 4096
#: A component's centroid is broadcast up to this number of components.
MOST_BROADCAST = 10_000
SUMS = ("n_leaves", "saved_bytes")


def _running_xor(value: str, name: str) -> Running:
    return Running(name, lambda w: F.call_function("bit_xor", value).over(w), lambda: F.call_function("bit_xor", value),
                   lambda s, w: F.call_function("bit_xor", s).over(w), lambda p, l: F.coalesce(p, F.lit(0)).bitwiseXOR(l))


def _steps(turns: DataFrame) -> DataFrame:
    """Each turn with the name of the prefix that it ends, its depth, its bytes and the turns from here on."""
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 62))).alias("turn"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    said = said.select("conv_id", "turn", "role", F.xxhash64("role", "text").alias("said"), F.xxhash64(F.lit(1), "text", "role").alias("said2"),
                       F.octet_length("text").cast("long").alias("bytes"))
    placed = keyed_scan(said, ["conv_id"], ["turn", "role", "said"], [running_count("depth")], TURNS_AT_ONCE, dedup=False)
    placed = placed.select("conv_id", "depth", "bytes", F.xxhash64("depth", "said").alias("said"), F.xxhash64("said2", "depth").alias("said2"))
    named = keyed_scan(placed, ["conv_id"], ["depth"], [_running_xor("said", "name"), _running_xor("said2", "name2")], TURNS_AT_ONCE, dedup=False)
    length = placed.groupBy("conv_id").agg(F.max("depth").alias("turns"))
    return named.join(length, "conv_id").select("conv_id", "depth", "name", "name2", "bytes", (F.col("turns") - F.col("depth") + 1).alias("rest"))


def _roll_up(parents: list[int], sizes: list[int], values: list[tuple[int, ...]]) -> list[list[int]]:
    """Totals over subtrees. ``parents`` gives each node's parent by position, or -1; ``sizes`` add up over subtrees."""
    children: list[list[int]] = [[] for _ in parents]
    for node, parent in enumerate(parents):
        if parent >= 0:
            children[parent].append(node)
    totals, done = [[0] * len(values[0]) for _ in parents], [False] * len(parents)
    tops = [node for node, parent in enumerate(parents) if parent < 0]
    while tops:
        top = centroid = tops.pop()
        half = sizes[top]
        while lower := next((c for c in children[centroid] if not done[c] and 2 * sizes[c] >= half), None):
            centroid = lower
        below, members = [0] * len(values[0]), [centroid]
        for node in members:
            below = [a + b for a, b in zip(below, values[node], strict=True)]
            members += [c for c in children[node] if not done[c]]
        node, taken = centroid, sizes[centroid]
        while True:
            totals[node] = [a + b for a, b in zip(totals[node], below, strict=True)]
            sizes[node] -= taken
            if node == top:
                break
            node = parents[node]
        done[centroid] = True
        tops += [c for c in children[centroid] if not done[c]]
        if centroid != top:
            tops.append(top)
    return totals


NODE = "conv_id long, depth long, parent long, size long, top_depth long, top_conv long, " + ", ".join(f"{c} long" for c in SUMS)


def _finish(nodes: DataFrame) -> DataFrame:
    """Subtree totals of components that each fit a task; each batch is cut where a component ends."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def close(rows: list[tuple]) -> pa.RecordBatch:
            at = {(row[4], row[5], row[0], row[1]): i for i, row in enumerate(rows)}
            parents = [-1 if row[1] == row[4] else at[row[4], row[5], row[2], row[1] - 1] for row in rows]
            totals = _roll_up(parents, [row[3] for row in rows], [row[6:] for row in rows])
            return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in
                                               (*list(zip(*rows, strict=True))[:2], *zip(*totals, strict=True))], ["conv_id", "depth", *SUMS])

        held: list[tuple] = []
        for batch in batches:
            held += zip(*(column.to_pylist() for column in batch.columns), strict=True)
            cut = len(held)
            while cut and held[cut - 1][4:6] == held[-1][4:6]:
                cut -= 1
            if cut:
                yield close(held[:cut])
                held = held[cut:]
        if held:
            yield close(held)

    schema = "conv_id long, depth long, " + ", ".join(f"{c} long" for c in SUMS)
    return nodes.select(*[part.split()[0] for part in NODE.split(", ")]).repartition("top_depth", "top_conv").sortWithinPartitions(
        "top_depth", "top_conv", "depth").mapInArrow(run, schema)


def _split(nodes: DataFrame, paths: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One level of the decomposition: what is left of each component, and what this level adds to totals.

    ``paths`` gives the node (as the smallest conversation through it) at each depth of each conversation.
    """
    component = ["top_depth", "top_conv"]

    def of_component(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if df.limit(MOST_BROADCAST + 1).count() <= MOST_BROADCAST else df

    whole = nodes.groupBy(*component).agg(F.max("size").alias("whole"))
    centroids = (nodes.join(of_component(whole), component).where(2 * F.col("size") >= F.col("whole")).groupBy(*component)
                 .agg(F.max(F.struct("depth", "conv_id", "size")).alias("centroid")).checkpoint())
    split = nodes.join(of_component(centroids), component)

    def node_at(df: DataFrame, conv: str, depth: Column, name: str) -> DataFrame:
        at = paths.select(F.col("path_conv").alias("_conv"), F.col("path_depth").alias("_depth"), F.col("path_node").alias(name))
        return df.withColumn("_c", F.col(conv)).withColumn("_d", depth).join(
            at, (F.col("_c") == F.col("_conv")) & (F.col("_d") == F.col("_depth")), "left").drop("_c", "_d", "_conv", "_depth")

    split = node_at(split, "conv_id", F.col("centroid.depth"), "over")
    split = node_at(split, "conv_id", F.col("centroid.depth") + 1, "branch")
    split = node_at(split, "centroid.conv_id", F.col("depth"), "beside")
    split = split.select(
        "*", ((F.col("depth") >= F.col("centroid.depth")) & F.col("over").eqNullSafe(F.col("centroid.conv_id"))).alias("is_below"),
        ((F.col("depth") <= F.col("centroid.depth")) & F.col("beside").eqNullSafe(F.col("conv_id"))).alias("is_path")).checkpoint()
    below = split.where("is_below").groupBy(*component).agg(*[F.sum(c).alias(f"below_{c}") for c in SUMS])
    added = split.where("is_path").join(of_component(below), component).select("conv_id", "depth", *[F.col(f"below_{c}").alias(c) for c in SUMS])
    left = split.where((F.col("depth") != F.col("centroid.depth")) | ~F.col("is_path")).select(
        "conv_id", "depth", "parent", F.when(F.col("is_path"), F.col("size") - F.col("centroid.size")).otherwise(F.col("size")).alias("size"),
        F.when(F.col("is_below"), F.col("centroid.depth") + 1).otherwise(F.col("top_depth")).alias("top_depth"),
        F.when(F.col("is_below"), F.col("branch")).otherwise(F.col("top_conv")).alias("top_conv"), *SUMS)
    return left.checkpoint(), added.checkpoint()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most_nodes: int = 100_000) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and which node each conversation ends at.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns
    follow their numbers, null first; equal numbers come in an order that depends
    only on what they say. Null roles and texts are empty, repeated rows are turns of
    their own, and turns without a conv_id are left out. ``conversations``
    (conv_id) may add conversations without turns, which end at the root.

    A node is told by ``conv_id``, its smallest conversation, and ``depth``. Each has its
    ``parent_conv_id`` (null for the root), conversations ``n_convs``, ``n_children``, and over its
    subtree the childless nodes ``n_leaves`` and ``saved_bytes``: what storing each
    node's last text once saves. The second table has ``member`` and the node's
    ``conv_id`` and ``depth``. No conversations give no nodes.
    """
    steps = _steps(turns).checkpoint()
    nodes = steps.groupBy("depth", "name", "name2").agg(
        F.min("conv_id").alias("node"), F.count("*").alias("n_convs"), F.sum("rest").alias("size"), F.min("bytes").alias("bytes"))
    walked = steps.join(nodes.drop("bytes"), ["depth", "name", "name2"]).select(
        "conv_id", "depth", "node", "n_convs", "size", "bytes", "rest", (F.col("size") <= most_nodes).alias("is_light"))
    walked = keyed_scan(walked, ["conv_id"], ["depth"], [
        running_max(F.struct("depth", "node"), "before", inclusive=False),
        running_min(F.when(F.col("is_light"), F.struct("depth", "node")), "top")], TURNS_AT_ONCE, dedup=False).checkpoint()
    own = walked.where("conv_id = node").select(
        "conv_id", "depth", F.col("before.node").alias("parent"), "n_convs", "size", "is_light",
        F.col("top.depth").alias("top_depth"), F.col("top.node").alias("top_conv"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_bytes"))
    children = own.where("depth > 1").groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    own = own.join(children, ["conv_id", "depth"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))).withColumn(
        "n_leaves", (F.col("n_children") == 0).cast("long")).checkpoint()

    light = _finish(own.where("is_light")).checkpoint()
    tops = own.where("is_light and depth = top_depth and depth > 1").select("conv_id", "depth", "parent").join(light, ["conv_id", "depth"])
    hung = tops.groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(*[F.sum(c).alias(f"hung_{c}") for c in SUMS])
    heavy = own.where("not is_light").select("conv_id", "depth", "parent", "size", *SUMS).join(hung, ["conv_id", "depth"], "left")
    heavy_walks = walked.where("not is_light")
    first = heavy_walks.where("depth = 1").select("conv_id", F.col("node").alias("top_conv"))
    heavy = heavy.join(first, "conv_id").select("conv_id", "depth", "parent", "size", F.lit(1).cast("long").alias("top_depth"), "top_conv",
                                                *[(F.col(c) + F.coalesce(f"hung_{c}", F.lit(0))).alias(c) for c in SUMS]).checkpoint()
    paths = heavy_walks.join(heavy.select("conv_id").distinct(), "conv_id", "left_semi").select(
        F.col("conv_id").alias("path_conv"), F.col("depth").alias("path_depth"), F.col("node").alias("path_node")).checkpoint()
    parts = [light]
    while True:
        counts = heavy.groupBy("top_depth", "top_conv").agg((F.count("*") > most_nodes).alias("is_large"))
        sized = heavy.join(counts, ["top_depth", "top_conv"])
        parts.append(_finish(sized.where("not is_large")))
        heavy = sized.where("is_large").drop("is_large")
        if heavy.isEmpty():
            break
        heavy, added = _split(heavy, paths)
        parts.append(added)
    totals = parts[0]
    for part in parts[1:]:
        totals = totals.unionByName(part)
    totals = totals.groupBy("conv_id", "depth").agg(*[F.sum(c).alias(c) for c in SUMS])
    below = own.drop(*SUMS).join(totals, ["conv_id", "depth"]).checkpoint()

    ids = steps.select("conv_id") if conversations is None else steps.select("conv_id").unionByName(
        conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")))
    ids = ids.distinct()
    under = below.where("depth = 1").agg(F.count("*").alias("n_children"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in SUMS])
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").join(F.broadcast(under)).select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", "n_children",
        F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), "saved_bytes").checkpoint()
    smallest = root.select(F.col("conv_id").alias("smallest"))
    rest = below.join(F.broadcast(smallest)).select(
        "conv_id", "depth", F.when(F.col("depth") == 1, F.col("smallest")).otherwise(F.col("parent")).alias("parent_conv_id"),
        "n_convs", "n_children", *SUMS)
    ends = walked.where("rest = 1").select(F.col("conv_id").alias("member"), F.col("node").alias("conv_id"), "depth")
    without = ids.join(ends.select(F.col("member").alias("conv_id")), "conv_id", "left_anti")
    at_root = without.select(F.col("conv_id").alias("member")).join(F.broadcast(smallest)).select(
        "member", F.col("smallest").alias("conv_id"), F.lit(0).cast("long").alias("depth"))
    return root.unionByName(rest), ends.unionByName(at_root)


def member_checksums(members: DataFrame, listed: int = 50_000) -> DataFrame:
    """SHA-256 of each node's members in rising order, joined by commas: conv_id, depth and ``ends_sha256``.

    Members are first written out in stretches of up to ``listed``, all over the
    cluster; only these texts are then put through the checksum, one after the
    other, and none is held longer than that.
    """
    def write(batches):
        node, first, ids = None, None, []
        for batch in batches:
            out = []
            for conv_id, depth, member in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if (conv_id, depth) != node or len(ids) >= listed:
                    if ids:
                        out.append((*node, first, ",".join(ids)))
                    node, first, ids = (conv_id, depth), member, []
                ids.append(str(member))
            if out:
                yield _rows(out, ("conv_id", "depth", "first", "ids"))
        if ids:
            yield _rows([(*node, first, ",".join(ids))], ("conv_id", "depth", "first", "ids"))

    def add_up(batches):
        node, digest = None, None
        for batch in batches:
            out = []
            for conv_id, depth, _, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if (conv_id, depth) == node:
                    digest.update(b",")
                else:
                    if node:
                        out.append((*node, digest.hexdigest()))
                    node, digest = (conv_id, depth), hashlib.sha256()
                digest.update(ids.encode())
            if out:
                yield _rows(out, ("conv_id", "depth", "ends_sha256"))
        if node:
            yield _rows([(*node, digest.hexdigest())], ("conv_id", "depth", "ends_sha256"))

    order = ["conv_id", "depth", "member"]
    stretches = members.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        write, "conv_id long, depth long, first long, ids string")
    return stretches.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "first").mapInArrow(
        add_up, "conv_id long, depth long, ends_sha256 string")


def _rows(rows: list[tuple], names: tuple[str, ...]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows, strict=True)], list(names))
