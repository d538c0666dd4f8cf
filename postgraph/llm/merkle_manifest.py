"""Merkle manifest: one hash that vouches for every document of a dataset, with a proof for each.

Documents are the leaves of one tree for each group (such as a source), and the
groups' roots are the leaves of a last tree.  ``FANOUT`` consecutive nodes make one
parent.  Every level is an equijoin of the nodes with themselves: the node in slot
zero of each run looks up its siblings by their computed places and emits the parent.
On the way back down, each run joins the proof of its parent, so a document's proof
is put together from two small rows and never shuffled.

A proof lets anyone who holds one document and the dataset's root check that the
document is unchanged: ``fold`` hashes its way up to the root.

Defined cases: null fields count as ``-``, which no value gives; null ids come first
in their group and the null group comes first; rows that share an id are ordered by
their hash, so repeated rows are leaves of their own; a lone leaf is its group's root
and a lone group's root is the dataset's; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postgraph.operators.ordering import number_rows
from postgraph.session import cut_lineage

FANOUT = 16
#: Characters of a digest in hexadecimal.
_WIDTH = 64
#: Tree of the groups' roots; the trees of the groups are numbered from 0.
_GROUPS = -1

_STEPS = "array<struct<before:string,after:string>>"


def record_digest(fields: list[str | Column], texts: Mapping[str, Column] | None = None) -> Column:
    """Hash of a row's fields, each with its length in bytes so that no two rows read alike.

    ``texts`` replaces the values of named fields.
    """
    parts = []
    for field in fields:
        value = (texts or {}).get(field, F.col(field)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _runs(nodes: DataFrame, fanout: int) -> DataFrame:
    """(tree, place, n, run): the joined digests of each run, under the place of its parent.

    ``nodes`` has tree, place, n (nodes of the tree on this level) and digest.
    """
    siblings = F.sequence(F.col("place"), F.least(F.col("place") + fanout, F.col("n")) - 1)
    first = (nodes.where((F.col("n") > 1) & (F.col("place") % fanout == 0))
             .select("tree", "n", F.explode(siblings).alias("place")))
    found = first.join(nodes.select("tree", "place", "digest"), ["tree", "place"])
    members = F.array_sort(F.collect_list(F.struct("place", "digest")))
    return (found.groupBy("tree", F.expr(f"place div {fanout}").alias("parent"))
            .agg(F.first("n").alias("n"), F.array_join(F.transform(members, lambda m: m["digest"]), "").alias("run"))
            .withColumnRenamed("parent", "place"))


def _step(run: Column, slot: Column) -> Column:
    """A proof's step: the digests before and after one slot of a run."""
    start = (slot * _WIDTH + 1).cast("int")
    return F.struct(F.substring(run, F.lit(1), start - 1).alias("before"),
                    F.substring(run, start + _WIDTH, F.length(run)).alias("after"))


def _climb(leaves: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """Runs of every level, and the top of each tree as (tree, level, digest)."""
    largest = leaves.agg(F.max("n")).first()[0] or 0
    nodes, levels = leaves.select("tree", "place", "n", "digest"), []
    tops = nodes.where("n = 1").select("tree", F.lit(0).alias("level"), "digest")
    while largest > 1:
        runs = cut_lineage(_runs(nodes, fanout))
        levels.append(runs)
        nodes = runs.select("tree", "place", F.ceil(F.col("n") / fanout).alias("n"), F.sha2("run", 256).alias("digest"))
        tops = tops.union(nodes.where("n = 1").select("tree", F.lit(len(levels)), "digest"))
        largest = -(-largest // fanout)
    return levels, cut_lineage(tops)


def _descend(levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """(tree, place, run, subroot, steps) of the lowest runs, steps being the proof of their parent.

    ``tops`` has tree, level, subroot and the steps from there on.  A tree of one leaf
    has no run and is returned with an empty one.
    """
    place = F.lit(0).cast("long").alias("place")
    above = None
    for level in reversed(range(len(levels))):
        known = tops.where(F.col("level") == level + 1).select("tree", place, "subroot", "steps")
        if above is not None:
            slots = F.sequence(F.lit(0), F.expr(f"length(run) div {_WIDTH} - 1"))
            known = known.union(above.withColumn("slot", F.explode(slots)).select(
                "tree", (F.col("place") * fanout + F.col("slot")).alias("place"), "subroot",
                F.concat(F.array(_step(F.col("run"), F.col("slot"))), F.col("steps"))))
        above = levels[level].join(known, ["tree", "place"]).select("tree", "place", "run", "subroot", "steps")
    alone = tops.where("level = 0").select("tree", place, F.lit("").alias("run"), "subroot", "steps")
    return alone if above is None else above.union(alone)


def _proven(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """Leaves with the columns subroot and proof (steps from the leaf upwards)."""
    homes = _descend(levels, tops, fanout).select(
        F.col("tree").alias("_tree"), F.col("place").alias("_run"), "run", "subroot", "steps")
    own = F.when(F.col("run") == "", F.col("steps")).otherwise(
        F.concat(F.array(_step(F.col("run"), F.col("place") % fanout)), F.col("steps")))
    return (leaves.join(homes, (F.col("tree") == F.col("_tree")) & (F.expr(f"place div {fanout}") == F.col("_run")))
            .withColumn("proof", own).drop("_tree", "_run", "run", "steps"))


def prove(leaves: DataFrame, group: str = "source", order: str = "doc_id", digest: str = "leaf",
          fanout: int = FANOUT) -> DataFrame:
    """``leaves`` with their group's root (subroot), the dataset's root, and a proof.

    A proof is an array of (before, after): the siblings' digests on either side, level
    by level.  It takes about ``fanout`` digests a level, so reduce or select it before
    the rows are stored.
    """
    leaves = cut_lineage(leaves)
    numbered = number_rows(leaves.select(F.struct(*leaves.columns).alias("row"), F.col(group).alias("_group"),
                                         F.col(digest).alias("digest"), F.col(order).alias("_order")),
                           [F.col("_group").asc_nulls_first(), F.col("_order").asc_nulls_first(), F.col("digest")],
                           name="at").drop("_order")
    groups = cut_lineage(numbered.groupBy(F.col("_group").alias("_of")).agg(
        F.min("at").alias("tree"), F.count(F.lit(1)).alias("n")))
    placed = numbered.join(groups, F.col("_group").eqNullSafe(F.col("_of"))).select(
        "row", "digest", "tree", (F.col("at") - F.col("tree")).alias("place"), "n")
    levels, tops = _climb(placed, fanout)

    # The groups' roots, in the order of their groups, are the leaves of the last tree.
    roots = number_rows(tops, [F.col("tree")], name="place").select(
        F.lit(_GROUPS).cast("long").alias("tree"), "place", F.lit(groups.count()).alias("n"), "digest",
        F.col("tree").alias("of"), "level")
    upper, top = _climb(roots, fanout)
    top = top.select("tree", "level", F.col("digest").alias("subroot"), F.array().cast(_STEPS).alias("steps"))
    proven = _proven(roots, upper, top, fanout)
    tops = cut_lineage(proven.select(F.col("of").alias("tree"), "level", F.struct(
        F.col("digest").alias("group"), F.col("subroot").alias("all")).alias("subroot"), F.col("proof").alias("steps")))
    return _proven(placed, levels, tops, fanout).select(
        "row.*", F.col("subroot.group").alias("subroot"), F.col("subroot.all").alias("root"), "proof")


def fold(digest: str | Column, proof: str | Column = "proof") -> Column:
    """The dataset's root that follows from a leaf and its proof."""
    leaf = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings_digest(proof: str = "proof") -> Column:
    """One hash of all siblings in a proof, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def verify_documents(leaves: DataFrame, found: str = "found", group: str = "source") -> DataFrame:
    """Check documents as they were found against the manifest of how they were recorded.

    ``leaves`` has doc_id, the recorded hash ``leaf`` and the hash ``found`` now.  One
    row per document: its hashes, the root that its proof leads to, and whether it holds.
    """
    return (prove(leaves, group).select(
        "doc_id", "leaf", "subroot", "root", siblings_digest().alias("proof_sha256"), fold(found).alias("folded_root"))
        .withColumn("verified", F.col("folded_root") == F.col("root")))
