"""Triples that break their own schema: domains, ranges and functional properties."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.rdf import OWL, RDF, RDF_TYPE, RDFS, TRIPLE_COLUMNS
from skein.operators.graph import transitive_closure

XSD_STRING = "http://www.w3.org/2001/XMLSchema#string"
#: Classes that every term belongs to.
UNIVERSAL = (RDFS + "Resource", OWL + "Thing")


def class_instances(graph: DataFrame) -> DataFrame:
    """Distinct ``(node, node_kind, cls)``: each typed term with its classes and all classes above them."""
    upwards = graph.where(F.col("p").isin(RDFS + "subClassOf", OWL + "equivalentClass"))
    downwards = upwards.where(F.col("p") == OWL + "equivalentClass").select(
        F.struct("o", "o_kind").alias("src"), F.struct("s", "s_kind").alias("dst"))
    above = transitive_closure(upwards.select(F.struct("s", "s_kind").alias("src"), F.struct("o", "o_kind").alias("dst")).union(downwards))
    types = graph.where(F.col("p") == RDF_TYPE).select(
        F.col("s").alias("node"), F.col("s_kind").alias("node_kind"), F.struct("o", "o_kind").alias("cls"))
    inherited = types.join(above.select(F.col("src").alias("cls"), "dst"), "cls").select("node", "node_kind", F.col("dst").alias("cls"))
    return types.union(inherited).distinct()


def schema_violations(graph: DataFrame) -> DataFrame:
    """One row per distinct triple, broken rule and expected class: ``(violation, expected, <triple columns>)``.

    ``domain`` and ``range``: the subject or object has a type but is no instance
    of the stated class; a literal's datatype has to be the stated one.
    ``functional``: the subject has several values of a functional property, and
    ``expected`` is empty.  Terms without any type break nothing.
    """
    stated = graph.where(F.col("p").isin(RDFS + "domain", RDFS + "range") & ~F.col("o").isin(*UNIVERSAL)).select(
        F.col("s").alias("p"), F.when(F.col("p") == RDFS + "domain", "domain").otherwise("range").alias("violation"),
        F.struct("o", "o_kind").alias("cls"))
    checked = graph.join(stated, "p")
    by_subject = F.col("violation") == "domain"
    nodes = checked.where(by_subject | (F.col("o_kind") != "literal")).withColumns({
        "node": F.when(by_subject, F.col("s")).otherwise(F.col("o")),
        "node_kind": F.when(by_subject, F.col("s_kind")).otherwise(F.col("o_kind"))})
    typed = graph.where(F.col("p") == RDF_TYPE).select(F.col("s").alias("node"), F.col("s_kind").alias("node_kind"))
    untrue = nodes.join(typed, ["node", "node_kind"], "left_semi").join(class_instances(graph), ["node", "node_kind", "cls"], "left_anti")
    datatype = F.when(F.col("o_lang") != "", RDF + "langString").when(F.col("o_datatype") == "", XSD_STRING).otherwise(F.col("o_datatype"))
    literals = checked.where(~by_subject & (F.col("o_kind") == "literal") & ~F.col("cls.o").isin(RDFS + "Literal") & (F.col("cls.o") != datatype))
    columns = ["violation", F.col("cls.o").alias("expected"), *TRIPLE_COLUMNS]
    single = graph.where((F.col("p") == RDF_TYPE) & (F.col("o") == OWL + "FunctionalProperty")).select(F.col("s").alias("p")).distinct()
    values = F.count("*").over(Window.partitionBy("s", "s_kind", "p"))
    several = graph.join(single, "p").withColumn("values", values).where("values > 1").select(
        F.lit("functional").alias("violation"), F.lit("").alias("expected"), *TRIPLE_COLUMNS)
    return untrue.select(columns).union(literals.select(columns)).union(several)
