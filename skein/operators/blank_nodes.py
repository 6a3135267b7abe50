"""Merging graphs whose blank-node labels hold only within their own file.

Blank nodes are the same unless their triples tell them apart.  All start in one group;
each round splits groups whose nodes differ in their triples, with every blank node
replaced by its group.  It ends when no group splits.  A group is a 128-bit digest of a
node's set of triples: sums of hashes, which aggregate partially, so a node with very
many triples is no burden for one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.functions.rdf import TRIPLE_COLUMNS
from skein.operators.fixpoint import RoundStore, write_round_table


def _local(file: str, term: str, kind: str) -> Column:
    """``(file, label)`` of a blank node, null for other terms."""
    return F.when(F.col(kind) == "bnode", F.struct(F.col(file).alias("file"), F.col(term).alias("label")))


def _occurrences(parsed: DataFrame) -> DataFrame:
    """``(node, place, fixed, other)``: each triple of each blank node as a digest of what is fixed in it, and the blank node at its other end."""
    subject, obj = _local("file", "s", "s_kind"), _local("file", "o", "o_kind")
    terms = ["o", "o_kind", "o_datatype", "o_lang"]
    ahead = parsed.where("s_kind = 'bnode'").select(subject.alias("node"), F.xxhash64(
        F.lit("s"), "p", *(F.when(obj.isNull(), F.col(c)) for c in terms)).alias("fixed"), obj.alias("other"))
    back = parsed.where("o_kind = 'bnode'").select(obj.alias("node"), F.xxhash64(
        F.lit("o"), "p", F.when(subject.isNull(), F.col("s")), F.lit(None), F.lit(None), F.lit(None)).alias("fixed"), subject.alias("other"))
    return ahead.union(back).distinct()


def same_nodes(parsed: DataFrame) -> DataFrame:
    """``(file, label, canonical_file, canonical_label, group)`` of every blank node of ``parsed`` (file and triple columns).

    The canonical node is the group's smallest by file, then label.  Repeated triples change nothing.
    """
    found = write_round_table(_occurrences(parsed))
    store = RoundStore(parsed.sparkSession, every=1)
    groups = store.keep(found.select("node", F.lit("").alias("group")).distinct(), 0)
    number = 1
    while True:
        others = groups.select(F.col("node").alias("other"), F.col("group").alias("other_group"))
        seen = found.join(others, "other", "left").select("node", "fixed", "other_group").distinct()
        total = lambda seed: F.sum(F.xxhash64(F.lit(seed), "fixed", "other_group").cast("decimal(38,0)")).cast("string")
        groups = store.keep(seen.groupBy("node").agg(F.md5(F.concat_ws(" ", total(1), total(2))).alias("group")), 1)
        before, number = number, groups.agg(F.count_distinct("group")).first()[0]
        if number <= before:
            break
    first = groups.groupBy("group").agg(F.min("node").alias("first"))
    return groups.join(first, "group").select("node.file", "node.label", F.col("first.file").alias("canonical_file"),
                                              F.col("first.label").alias("canonical_label"), "group")


def merged_graph(parsed: DataFrame, nodes: DataFrame) -> DataFrame:
    """The distinct triples of ``parsed``, with one blank node for each group of ``nodes``."""
    names = nodes.select("file", "label", F.concat(F.lit("_:n"), "group").alias("name"))
    out = parsed.select("file", *TRIPLE_COLUMNS)
    for term in ("s", "o"):
        label = F.when(F.col(f"{term}_kind") == "bnode", F.col(term))
        out = out.withColumn("label", label).join(names, ["file", "label"], "left").withColumn(
            term, F.coalesce("name", term)).drop("label", "name")
    return out.select(*TRIPLE_COLUMNS).distinct()
