"""A manifest of a dataset as a Merkle tree, with a proof for every row.

Nodes are stored by their digest, as records of their children.  A proof is read off on the
way from the root down to a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlake.operators.ordering import assign_keys, join_groups
from marginlake.session import scratch_path

FAN_OUT = 8
HEX = 64  # characters of a digest
STEP = "struct<before: string, after: string>"


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of the values, each as its UTF-8 length, a colon and the value, or ``-`` if null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def build_trees(leaves: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Build one tree over the leaves of each group.

    ``leaves`` has ``grp``, ``rank`` (from 0), ``size`` (leaves of the group) and ``digest``.
    Every eight neighbours are replaced by the digest of theirs, level by level, until one is
    left.  Returns the roots (``grp``, ``digest``, ``height``) and the records of each level:
    ``digest`` and ``children``, the children's digests in a row.
    """
    size = leaves.agg(F.max("size")).first()[0] or 0
    nodes, records = leaves.select("grp", "rank", "size", "digest"), []
    roots = nodes.where("size = 1").select("grp", "digest", F.lit(0).alias("height"))
    while size > 1:
        size = -(-size // FAN_OUT)
        of_run = F.array_sort(F.collect_list(F.struct("rank", "digest")))["digest"]
        runs = nodes.where("size > 1").groupBy(
            "grp", F.expr(f"rank DIV {FAN_OUT}").alias("rank"), F.expr(f"(size + {FAN_OUT - 1}) DIV {FAN_OUT}").alias("size")
        ).agg(F.array_join(of_run, "").alias("children"))
        nodes = _stored(runs.withColumn("digest", F.sha2("children", 256)), "nodes")
        records.append(nodes.select("digest", "children"))
        roots = roots.unionAll(nodes.where("size = 1").select("grp", "digest", F.lit(len(records)).alias("height")))
    return roots, records


def _beside(child: Column) -> Column:
    """The digests before and after a child in its run."""
    return F.struct(F.substring("children", F.lit(1), child * HEX).alias("before"),
                    F.substring("children", (child + 1) * HEX + 1, F.lit(FAN_OUT * HEX)).alias("after"))


def descend(leaves: DataFrame, roots: DataFrame, records: list[DataFrame]) -> DataFrame:
    """Add ``path`` to each leaf: what stands beside the way from the root to it, from the top down.

    ``roots`` has ``grp``, ``digest``, ``height`` and the ``path`` that leads to each root.
    The digits of a leaf's rank, to the base of eight, say which child to take.  Leaves below
    the same node go down together, so a level has one row per node, not per leaf.
    """
    at = roots.select("grp", F.lit(0).cast("long").alias("rank"), "digest", "path", "height")
    way = at.where("false").drop("height")
    for level in range(len(records), 0, -1):
        # Equal subtrees have one record, whatever the number of nodes that lead to it.
        children = records[level - 1].groupBy("digest").agg(F.min("children").alias("children"))
        here = way.unionAll(at.where(F.col("height") == level).drop("height")).join(children, "digest")
        if level > 1:
            child = F.explode(F.sequence(F.lit(0), (F.length("children") / HEX - 1).cast("int"))).alias("child")
            way = here.select("*", child).select(
                "grp", (F.col("rank") * FAN_OUT + F.col("child")).alias("rank"),
                F.substring("children", F.col("child") * HEX + 1, F.lit(HEX)).alias("digest"),
                F.concat("path", F.array(_beside(F.col("child")))).alias("path"))
    alone = at.where("height = 0").select("grp", F.col("rank").alias("node"), "path", F.lit(None).cast("string").alias("children"))
    if records:
        alone = alone.unionAll(here.select("grp", F.col("rank").alias("node"), "path", "children"))
    child = F.expr(f"CAST(rank % {FAN_OUT} AS INT)")
    path = F.when(F.col("children").isNull(), F.col("path")).otherwise(F.concat("path", F.array(_beside(child))))
    return (leaves.withColumn("node", F.expr(f"rank DIV {FAN_OUT}")).join(alone, ["grp", "node"])
            .withColumn("path", path).drop("node", "children"))


def fold(leaf: str, path: str = "path") -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(F.reverse(path), F.col(leaf), lambda node, beside: F.sha2(
        F.concat(beside["before"], node, beside["after"]), 256))


def prove_rows(rows: DataFrame, group_column: str, columns: Sequence[str], id_column: str = "doc_id",
               received: Column | None = None) -> DataFrame:
    """Build the manifest of a table and check rows against it.

    The leaves are the digests of ``columns``.  Those with the same value of
    ``group_column``, in order of their id, form a tree, and the trees' roots, in order of
    that value, null first, form another one.  ``received`` is the digest of each row as it
    arrived; without it rows are checked as they are.

    Returns one row per input row: the id, ``leaf``, ``subroot``, ``root``, ``proof_sha256``
    (of the digests beside the path, from the leaf up), ``folded_root`` (from the received
    row and its path) and ``verified`` (whether that is the root).  Nulls count as values of
    their own.  Rows that repeat an id are ordered by their digests; equal rows are leaves of
    their own.  An empty table gives an empty result; further columns are ignored.
    """
    leaf = row_digest(columns)
    group = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit(""))
    digests = _stored(rows.select(F.col(id_column).alias("id"), group.alias("name"), leaf.alias("digest"),
                                  (leaf if received is None else received).alias("received")), "leaves")
    numbered = assign_keys(digests, ["name", "id", "digest"], "place", start=0)
    groups = numbered.groupBy("name").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    groups = _stored(assign_keys(groups, ["name"], "grp", start=0), "groups")
    leaves = join_groups(numbered, groups, ["name"]).withColumn("rank", F.col("place") - F.col("first"))
    subroots, records = build_trees(leaves)
    subroots = _stored(subroots, "subroots")

    tops = subroots.select(F.lit(0).cast("long").alias("grp"), F.col("grp").alias("rank"), "digest", "height").withColumn(
        "size", F.lit(subroots.count()))
    top, top_records = build_trees(tops)
    root = F.first("digest")
    top = top.withColumn("path", F.array().cast(f"array<{STEP}>"))
    paths = descend(tops.withColumnRenamed("digest", "subroot"), top, top_records)
    entries = paths.select(F.col("rank").alias("grp"), F.col("subroot").alias("digest"), "height", "path")

    found = descend(leaves, entries, records)
    found = join_groups(found, subroots.select("grp", F.col("digest").alias("subroot")), ["grp"])
    beside = F.transform(F.reverse("path"), lambda s: F.concat(s["before"], s["after"]))
    return found.select(
        F.col("id").alias(id_column), F.col("digest").alias("leaf"), "subroot", top.select(root).scalar().alias("root"),
        F.sha2(F.array_join(beside, ""), 256).alias("proof_sha256"), fold("received").alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
