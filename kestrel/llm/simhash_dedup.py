"""Near-duplicate texts by 64-bit SimHash fingerprints.

Texts are linked when their fingerprints differ in few bits; linked texts form
components. Each distinct fingerprint is handled once, however many texts have
it. Fingerprints that differ in at most ``d`` bits agree in at least ``8 - d``
of their 8 bytes. The index therefore has a posting list for each choice of
that many byte positions, so that only pairs that reach the least number of
shared bytes ever meet; their bits are then compared.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.names import free_name
from kestrel.llm.columns import with_python_columns
from kestrel.operators.heavy_join import join_heavy


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit integer.

    Words stand between ASCII white space, with A-Z in lower case. A bit is 1
    if it is set in over half the shingles' XXH64 hashes (seed 42). A text of
    fewer words is one shingle; one without words has fingerprint 0.
    """
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[start:start + 4096].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def add_fingerprints(df: DataFrame, text: str = "text", shingle: int = 3, output: str = "fingerprint") -> DataFrame:
    """``df`` with the fingerprint of each whole text."""
    return with_python_columns(df, text, [(output, "long")],
                               lambda: lambda texts: [[fingerprint(value, shingle) for value in texts]])


def linked_fingerprints(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct values in ``fingerprint`` that differ in 1 to ``max_distance`` bits."""
    kept = [sum(0xFF << 8 * byte for byte in chosen) for chosen in combinations(range(8), 8 - max_distance)]
    masks = [mask - (1 << 64) if mask >= 1 << 63 else mask for mask in kept]
    postings = fingerprints.select("fingerprint", F.posexplode(F.array(
        [F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")) for mask in masks])).alias("list", "key"))
    shared = (postings.groupBy("list", "key").agg(F.count("*").alias("n"))
              .where("n > 1").select("list", "key"))
    near = postings.join(shared, ["list", "key"], "left_semi")
    a, b = near.select("list", "key", F.col("fingerprint").alias("a")), near.select("list", "key", F.col("fingerprint").alias("b"))
    return (a.join(b, ["list", "key"]).where("a < b")
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
            .select("a", "b").distinct())


def smallest_reachable(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """For each (node, label) of ``nodes``, the smallest label that ``links`` (a, b) lead to.

    Labels spread along links and then jump to the label's own label, so long
    chains need few rounds. Each round's result is checkpointed, which cuts the
    lineage and survives lost executors.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    touched = both.select(F.col("a").alias("node")).distinct()
    state = nodes.join(touched, "node", "left_semi").select("node", "label").checkpoint()
    while True:
        spread = (both.join(state.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                  .agg(F.min("label").alias("near")))
        lower = state.join(spread, "node").select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        best = lower.groupBy(F.col("old").alias("label")).agg(F.min("label").alias("root"))
        new = (lower.join(best, "label", "left")
               .select("node", "old", F.least("label", "root").alias("label")).checkpoint())
        state = new.select("node", "label")
        if new.where("label < old").isEmpty():
            return state


def near_duplicate_components(df: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = 3,
                              max_distance: int = 2) -> DataFrame:
    """One row per row of ``df``: its id, fingerprint and component_id.

    component_id is the smallest id among all texts that a chain of links
    reaches, the text's own included. Texts without words have fingerprint 0 and
    link like any other. Rows with a null id take part but never name a
    component; one made of them alone has a null component_id.
    """
    prints = add_fingerprints(df.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text")), "text", shingle)
    prints = prints.select("doc_id", "fingerprint").checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    reached = smallest_reachable(
        classes.select(F.col("fingerprint").alias("node"), F.coalesce("first_id", F.lit((1 << 63) - 1)).alias("label")),
        linked_fingerprints(classes.select("fingerprint"), max_distance))
    named = (classes.join(reached.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
             .select("fingerprint", F.coalesce(F.when(F.col("label") < (1 << 63) - 1, F.col("label")), "first_id")
                     .alias("component_id")))
    return join_heavy(prints, named, ["fingerprint"], spread_by=["doc_id"]).select(F.col("doc_id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(df: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = 3,
                         max_distance: int = 2) -> DataFrame:
    """``df`` with one row of each component: the one that has the smallest id.

    A null id comes after all others. Rows are told apart by two hashes of all
    their columns, so ids may repeat; of rows that are equal throughout, one stays.
    The first row is picked per fingerprint and then per component, so that no
    task gathers a large group of copies.
    """
    one, two = (free_name(name, df) for name in ("row_hash", "row_check"))
    keyed = df.withColumn(one, F.xxhash64(*df.columns)).withColumn(two, F.xxhash64(F.lit(1), *df.columns))
    rows = (add_fingerprints(keyed.select(F.col(id_column).alias("id"), F.col(text).alias("text"), one, two), "text", shingle)
            .groupBy(one, two).agg(F.min("id").alias("id"), F.min("fingerprint").alias("fingerprint"), F.count("*").alias("copies"))
            .checkpoint())
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", one, two)
    firsts = rows.groupBy("fingerprint").agg(F.min(order).alias("first")).checkpoint()
    prints = firsts.select("fingerprint")
    reached = smallest_reachable(prints.select(F.col("fingerprint").alias("node"), F.col("fingerprint").alias("label")),
                                 linked_fingerprints(prints, max_distance))
    stay = (firsts.join(reached.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
            .groupBy(F.coalesce("label", "fingerprint").alias("component")).agg(F.min("first").alias("first"))
            .select(f"first.{one}", f"first.{two}"))
    kept = keyed.join(rows.join(stay, [one, two], "left_anti").select(one, two), [one, two], "left_anti")
    repeated = rows.where("copies > 1").select(one, two)
    if not repeated.isEmpty():
        kept = kept.join(repeated, [one, two], "left_anti").unionByName(
            kept.join(repeated, [one, two], "left_semi").dropDuplicates([one, two]))
    return kept.select(df.columns)
