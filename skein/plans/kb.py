"""Jobs over N-Triples dumps of the media archive (``kb_lines``).

Every job starts from the parsed lines; "the graph" is the set of distinct
triples over the seven triple columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skein.functions.rdf import RDF_TYPE, RDFS, OWL, TRIPLE_COLUMNS
from skein.operators import graph as g
from skein.operators import inference as inf
from skein.operators import triples as tr
from skein.operators.blank_nodes import merged_graph, same_nodes
from skein.operators.fixpoint import unknown_rows, write_round_table
from skein.operators.paths import Part, path_pairs
from skein.operators.schema_checks import schema_violations
from skein.session import scratch_path
from skein.sources import ntriples as nt
from skein.sources.tables import load_table

ARCHIVE = "http://archive.example.org/"
LICENCE = ARCHIVE + "prop/licence"
OPEN_LICENCE = ARCHIVE + "res/Licence:Open-Attribution-2.0"
REVOKED_LICENCE = ARCHIVE + "res/Licence:Revoked"
AUTHOR = ARCHIVE + "prop/author"
NAME = ARCHIVE + "prop/name"
PARTITION_COLUMNS = ["s_kind", "p", "o_kind", "o_datatype", "has_lang"]


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "kb_lines")


def parse_kb_ntriples(spark: SparkSession, folder: str) -> DataFrame:
    return nt.parse_lines(_lines(spark, folder))


def kb_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return nt.rejects(_lines(spark, folder))


def kb_graph(spark: SparkSession, folder: str) -> DataFrame:
    return nt.graph(_lines(spark, folder))


def kb_triple_stats(spark: SparkSession, folder: str) -> DataFrame:
    return tr.triple_stats(kb_graph(spark, folder))


def kb_triple_stats_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates straight from the parsed rows: no de-duplication shuffle is needed."""
    return tr.approx_triple_stats(parse_kb_ntriples(spark, folder))


def kb_distinct_terms(spark: SparkSession, folder: str) -> DataFrame:
    return tr.distinct_terms(kb_graph(spark, folder))


def kb_property_usage(spark: SparkSession, folder: str) -> DataFrame:
    return tr.property_usage(kb_graph(spark, folder))


def kb_first_triples(spark: SparkSession, folder: str) -> DataFrame:
    """The five parsed triples earliest in (file, line_no) order (a top-k, not a sort of everything)."""
    return parse_kb_ntriples(spark, folder).orderBy("file", "line_no").limit(5).select("file", "line_no", "s", "p", "o")


def kb_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Subjects of (ANY, licence, Open-Attribution-2.0)."""
    return tr.find(kb_graph(spark, folder), p=LICENCE, o=OPEN_LICENCE, o_kind="iri").select("s", "s_kind")


def kb_literal_objects(spark: SparkSession, folder: str) -> DataFrame:
    lit = kb_graph(spark, folder).where(F.col("o_kind") == "literal")
    return lit.select("s", "s_kind", "p", "o", "o_datatype", "o_lang")


def write_ntriples(graph: DataFrame, path: str) -> None:
    """Write canonical N-Triples text files (literal subjects left out)."""
    tr.ntriples_lines(graph).write.mode("overwrite").text(path)


def kb_ntriples_export(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical lines of the graph, written as text files and read back."""
    path = scratch_path(spark, "kb-export")
    write_ntriples(kb_graph(spark, folder), path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def kb_merge_dumps(spark: SparkSession, folder: str) -> DataFrame:
    return tr.merge_dumps(parse_kb_ntriples(spark, folder))


def kb_vertex_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return tr.vertex_degrees(kb_graph(spark, folder))


def _node_id(term: str, kind: str):
    return F.concat(F.col(kind), F.lit("|"), F.col(term))


def kb_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank of every vertex: PageRank over node vertices, where every triple is an edge; literal vertices keep the reset value."""
    graph = kb_graph(spark, folder)
    edges = tr.edges(graph).select(_node_id("s", "s_kind").alias("src"), _node_id("o", "o_kind").alias("dst"))
    vertices = tr.subject_terms(graph).unionByName(tr.object_terms(graph)).distinct()
    nodes = vertices.where(F.col("kind") != "literal").select(_node_id("term", "kind").alias("id")).distinct()
    ranks = g.pagerank(nodes, edges)
    joined = vertices.join(ranks, _node_id("term", "kind") == ranks["id"], "left")
    return joined.select(*tr.TERM_COLUMNS, F.coalesce(F.col("rank"), F.lit(0.15)).alias("rank"))


def kb_pagerank_top50(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """The ``k`` highest-ranked vertices labelled by their term, ties by term."""
    top = kb_pagerank(spark, folder).orderBy(F.desc("rank"), "term", "kind").limit(k)
    pos = F.row_number().over(Window.orderBy(F.desc("rank"), "term", "kind"))
    return top.select(pos.cast("int").alias("pos"), "term", "kind", "rank")


def write_partitioned(graph: DataFrame, path: str) -> None:
    """Store triples in one folder per (s_kind, p, o_kind, o_datatype, has_lang) combination."""
    flagged = graph.withColumn("has_lang", F.col("o_lang") != "")
    # Adaptive execution splits what a frequent predicate would put into one task.
    flagged.hint("rebalance", *(F.col(c) for c in PARTITION_COLUMNS)).write.mode("overwrite").partitionBy(*PARTITION_COLUMNS).parquet(path)


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Triples back from ``write_partitioned``; the schema is given so no partition type is guessed."""
    schema = "s string, o string, o_lang string, s_kind string, p string, o_kind string, o_datatype string, has_lang boolean"
    df = spark.read.schema(schema).parquet(path)
    return df.select("s", "s_kind", "p", "o", "o_kind", F.coalesce("o_datatype", F.lit("")).alias("o_datatype"),
                     F.coalesce("o_lang", F.lit("")).alias("o_lang"))


def kb_partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    path = scratch_path(spark, "kb-partitioned")
    write_partitioned(kb_graph(spark, folder), path)
    return read_partitioned(spark, path)


def kb_pattern_match(spark: SparkSession, folder: str) -> DataFrame:
    """?f author ?u . ?f licence <Open-Attribution-2.0> . OPTIONAL { ?u name ?n }"""
    solutions = tr.match_patterns(
        kb_graph(spark, folder),
        [("?f", AUTHOR, "?u"), ("?f", LICENCE, OPEN_LICENCE)],
        optional=[("?u", NAME, "?n")],
    )
    return solutions.select("f", "u", "n")


def kb_transitive_closure(spark: SparkSession, folder: str) -> DataFrame:
    graph = kb_graph(spark, folder)
    hier = graph.where(F.col("p").isin(inf.SUB_CLASS, inf.SUB_PROPERTY) & (F.col("s_kind") != "literal") & (F.col("o_kind") != "literal"))
    # Terms carry their kind so a blank node and an IRI with the same text stay apart.
    edges = hier.select("p", F.struct("s", "s_kind").alias("src"), F.struct("o", "o_kind").alias("dst"))
    closed = g.transitive_closure(edges, group=["p"])
    return closed.select(F.col("src.s").alias("s"), "p", F.col("dst.o").alias("o")).distinct()


def _node_edges(graph: DataFrame) -> DataFrame:
    """Triples between IRIs and blank nodes as ``(src, p, dst)``, each end with its kind."""
    nodes = graph.where((F.col("s_kind") != "literal") & (F.col("o_kind") != "literal"))
    return nodes.select(F.struct(F.col("s").alias("term"), F.col("s_kind").alias("kind")).alias("src"), "p",
                        F.struct(F.col("o").alias("term"), F.col("o_kind").alias("kind")).alias("dst"))


def kb_rights_holders(spark: SparkSession, folder: str) -> DataFrame:
    """Everyone who made a work, or a work shown in it however indirectly, under all names linked by owl:sameAs."""
    prop = ARCHIVE + "prop/"
    shown = Part([prop + "depicts"], [prop + "depictedIn"], repeated=True)
    made = Part([prop + "author", prop + "photographer", prop + "illustrator"])
    same = Part([OWL + "sameAs"], [OWL + "sameAs"], repeated=True)
    edges = write_round_table(_node_edges(kb_graph(spark, folder)))
    return path_pairs(edges, [shown, made, same]).select(
        F.col("src.term").alias("work"), F.col("src.kind").alias("work_kind"),
        F.col("dst.term").alias("holder"), F.col("dst.kind").alias("holder_kind"))


def kb_withdraw_works(spark: SparkSession, folder: str) -> DataFrame:
    """Triples that no longer hold once works with a revoked licence leave the archive.

    The stored graph of all inferred triples is replaced by its next version, derived from
    the version before.
    """
    graph = write_round_table(kb_graph(spark, folder))
    store = scratch_path(spark, "inferred-archive")
    inf.closure(graph, inf.RDFS_SIMPLE).write.parquet(f"{store}/version=0")
    before = spark.read.parquet(f"{store}/version=0")
    works = tr.find(graph, p=LICENCE, o=REVOKED_LICENCE, o_kind="iri").select("s", "s_kind").distinct()
    removed = write_round_table(graph.join(works, ["s", "s_kind"], "left_semi").select(*TRIPLE_COLUMNS).union(
        graph.join(works.toDF("o", "o_kind"), ["o", "o_kind"], "left_semi").select(*TRIPLE_COLUMNS)).distinct())
    inf.withdraw(before, graph, removed, inf.RDFS_SIMPLE).write.parquet(f"{store}/version=1")
    lost = unknown_rows(before, spark.read.parquet(f"{store}/version=1"), TRIPLE_COLUMNS)
    return lost.join(graph.select(*TRIPLE_COLUMNS, F.lit(True).alias("asserted")), TRIPLE_COLUMNS, "left").select(
        *TRIPLE_COLUMNS, F.coalesce("asserted", F.lit(False)).alias("asserted"))


def kb_merge_local_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Which blank nodes of all dumps are the same node, if labels hold only within their file.

    The merged graph is written as N-Triples.
    """
    parsed = write_round_table(parse_kb_ntriples(spark, folder))
    nodes = write_round_table(same_nodes(parsed))
    write_ntriples(merged_graph(parsed, nodes), scratch_path(spark, "merged-nodes"))
    return nodes.drop("group")


def work_documents(closed: DataFrame) -> DataFrame:
    """One nested document per work of the inferred graph ``closed``: types, descriptions, contributors, categories, licences."""
    prop = ARCHIVE + "prop/"
    closed = write_round_table(closed)
    links = closed.where("s_kind != 'literal' and o_kind != 'literal'")
    works = links.where((F.col("p") == RDF_TYPE) & (F.col("o") == ARCHIVE + "class/Work")).select("s", "s_kind").distinct()
    of = lambda facts, p: facts.where(F.col("p") == p).join(works, ["s", "s_kind"], "left_semi")

    names = closed.where((F.col("p") == NAME) & (F.col("o_kind") == "literal")).groupBy(
        F.col("s").alias("o"), F.col("s_kind").alias("o_kind")).agg(F.array_sort(F.collect_set("o")).alias("names"))
    no_names = F.array().cast("array<string>")
    contributors = of(links, prop + "contributor").join(names, ["o", "o_kind"], "left").withColumn(
        "value", F.struct(F.col("o").alias("term"), F.coalesce("names", no_names).alias("names")))
    above = g.transitive_closure(_node_edges(links.where(F.col("p") == prop + "broader")))
    own = of(links, prop + "category").select("s", "s_kind", F.struct(F.col("o").alias("term"), F.col("o_kind").alias("kind")).alias("src"))
    categories = own.union(own.join(above, "src").select("s", "s_kind", "dst")).withColumn("value", F.col("src.term"))
    descriptions = of(closed.where("o_kind = 'literal'"), prop + "description").withColumn(
        "value", F.struct(F.col("o").alias("text"), F.col("o_lang").alias("lang")))

    documents = works
    for field, values in {"types": of(links, RDF_TYPE).withColumn("value", F.col("o")), "descriptions": descriptions,
                          "contributors": contributors, "categories": categories,
                          "licences": of(links, LICENCE).withColumn("value", F.col("o"))}.items():
        lists = values.groupBy("s", "s_kind").agg(F.array_sort(F.collect_set("value")).alias(field))
        documents = documents.join(lists, ["s", "s_kind"], "left").withColumn(
            field, F.coalesce(field, F.array().cast(lists.schema[field].dataType)))
    return documents.withColumnsRenamed({"s": "work", "s_kind": "kind"})


def kb_work_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The archive's works as documents for the search index, written as JSON lines.

    The files become visible together when the whole job has succeeded.
    """
    documents = write_round_table(work_documents(kb_rdfs_simple(spark, folder)))
    documents.write.json(scratch_path(spark, "work-documents"))
    return documents


def kb_rdfs_simple(spark: SparkSession, folder: str) -> DataFrame:
    return inf.closure(kb_graph(spark, folder), inf.RDFS_SIMPLE)


def kb_rdfs_inference(spark: SparkSession, folder: str) -> DataFrame:
    """RDFS entailment with resource typing, written as N-Triples (literal subjects left out), returned whole."""
    result = inf.rdfs_entailment(kb_graph(spark, folder))
    write_ntriples(result, scratch_path(spark, "kb-rdfs"))
    return result


def kb_owl_horst(spark: SparkSession, folder: str) -> DataFrame:
    return inf.owl_horst(kb_graph(spark, folder))


def sameas_groups(graph: DataFrame) -> DataFrame:
    links = graph.where((F.col("p") == OWL + "sameAs") & (F.col("s_kind") != "literal") & (F.col("o_kind") != "literal"))
    edges = links.select(F.col("s").alias("src"), F.col("o").alias("dst"))
    vertices = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    comps = g.connected_components(vertices, edges)
    return comps.select(F.col("id").alias("term"), F.col("component").alias("canonical"))


def kb_sameas_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each term linked by owl:sameAs with the smallest term of its group (code point order)."""
    return sameas_groups(kb_graph(spark, folder))


def kb_schema_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Triples of the archive that break a domain, a range or a functional property of its own schema."""
    return schema_violations(write_round_table(kb_graph(spark, folder)))


def kb_class_instance_counts(spark: SparkSession, folder: str) -> DataFrame:
    closed = kb_rdfs_simple(spark, folder)
    typed = closed.where(F.col("p") == RDF_TYPE).select("s", "s_kind", F.col("o").alias("class_iri")).distinct()
    return typed.groupBy("class_iri").agg(F.count(F.lit(1)).alias("instances"))


_IRI = r'[^\x00-\x20<>"]*:[^\x00-\x20<>"]*'
_BNODE = r"_:[A-Za-z0-9_](?:[A-Za-z0-9_.\-]*[A-Za-z0-9_\-])?"
_LIT = r'(?:[^"\\\n\r]|\\[tbnrf"\'\\]|\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8})*'
_LANG = r"[A-Za-z]+(?:-[A-Za-z0-9]+)*"
_LINE = (r"^[ \t]*(?:<(" + _IRI + r")>|(" + _BNODE + r"))[ \t]+<(" + _IRI + r")>[ \t]+(?:<(" + _IRI + r")>|(" + _BNODE
         + r')|"(' + _LIT + r')"(?:@(' + _LANG + r")|\^\^<(" + _IRI + r")>)?)[ \t]*\.[ \t]*$").replace("'", "''")

# DuckDB: parsed triple rows of the dumps, escapes decoded through a piecewise list transform.
PARSE_KB_NTRIPLES_SQL = rf"""
with l as (select file, line_no, regexp_replace(line, '\r$', '') as line from kb_lines),
b as (select * from l where not regexp_matches(line, '^[ \t]*(#|$)')),
m as (select file, line_no, regexp_extract(line, '{_LINE}', ['si', 'sb', 'p', 'oi', 'ob', 'lit', 'lang', 'dt']) as g
      from b where regexp_matches(line, '{_LINE}'))
select file, line_no,
  case when g.si <> '' then g.si else g.sb end as s,
  case when g.si <> '' then 'iri' else 'bnode' end as s_kind,
  g.p as p,
  case when g.oi <> '' then g.oi when g.ob <> '' then g.ob
       when not contains(g.lit, '\') then g.lit
       else array_to_string(list_transform(regexp_extract_all(g.lit, '\\U[0-9A-Fa-f]{{8}}|\\u[0-9A-Fa-f]{{4}}|\\.|[^\\]+'),
         lambda x: case when x[1:2] = '\U' or x[1:2] = '\u' then chr(('0x' || x[3:])::integer)
                        when x = '\t' then chr(9) when x = '\b' then chr(8) when x = '\n' then chr(10)
                        when x = '\r' then chr(13) when x = '\f' then chr(12) when x = '\"' then '"'
                        when x = '\''' then '''' when x = '\\' then '\' else x end), '') end as o,
  case when g.oi <> '' then 'iri' when g.ob <> '' then 'bnode' else 'literal' end as o_kind,
  case when g.oi = '' and g.ob = '' then g.dt else '' end as o_datatype,
  case when g.oi = '' and g.ob = '' then g.lang else '' end as o_lang
from m
"""

KB_GRAPH_SQL = f"select distinct s, s_kind, p, o, o_kind, o_datatype, o_lang from ({PARSE_KB_NTRIPLES_SQL})"

KB_TRIPLE_STATS_SQL = f"""
select count(*) as triples, count(distinct (s, s_kind)) as subjects, count(distinct p) as predicates,
       count(distinct (o, o_kind, o_datatype, o_lang)) as objects
from ({KB_GRAPH_SQL})
"""

KB_DISTINCT_TERMS_SQL = f"""
with gr as ({KB_GRAPH_SQL})
select distinct 'subject' as position, s as term, s_kind as kind, '' as datatype, '' as lang from gr
union select distinct 'predicate', p, 'iri', '', '' from gr
union select distinct 'object', o, o_kind, o_datatype, o_lang from gr
"""

KB_PROPERTY_USAGE_SQL = rf"""
select p as predicate, regexp_extract(p, '([^/#]*)$', 1) as local_name, count(*) as triples from ({KB_GRAPH_SQL}) group by p
"""

KB_FIRST_TRIPLES_SQL = f"select file, line_no, s, p, o from ({PARSE_KB_NTRIPLES_SQL}) order by file, line_no limit 5"

KB_LOOKUP_SQL = f"""
select s, s_kind from ({KB_GRAPH_SQL})
where p = '{LICENCE}' and o = '{OPEN_LICENCE}' and o_kind = 'iri'
"""

KB_LITERAL_OBJECTS_SQL = f"select s, s_kind, p, o, o_datatype, o_lang from ({KB_GRAPH_SQL}) where o_kind = 'literal'"

KB_MERGE_DUMPS_SQL = f"""
select count(distinct file) as files, s, s_kind, p, o, o_kind, o_datatype, o_lang
from ({PARSE_KB_NTRIPLES_SQL}) group by s, s_kind, p, o, o_kind, o_datatype, o_lang
"""

KB_PARTITIONED_WRITE_SQL = KB_GRAPH_SQL

KB_VERTEX_DEGREES_SQL = f"""
with gr as ({KB_GRAPH_SQL}),
v as (select s as term, s_kind as kind, '' as datatype, '' as lang from gr
      union select o, o_kind, o_datatype, o_lang from gr),
e as (select * from gr where o_kind <> 'literal'),
od as (select s as term, s_kind as kind, count(*) as n from e group by all),
id as (select o as term, o_kind as kind, count(*) as n from e group by all)
select v.term, v.kind, v.datatype, v.lang,
  case when v.kind = 'literal' then 0 else coalesce(id.n, 0) end::bigint as in_degree,
  case when v.kind = 'literal' then 0 else coalesce(od.n, 0) end::bigint as out_degree
from v left join od on od.term = v.term and od.kind = v.kind left join id on id.term = v.term and id.kind = v.kind
"""

KB_PATTERN_MATCH_SQL = f"""
with gr as ({KB_GRAPH_SQL})
select distinct a.s as f, a.o as u, n.o as n
from gr a
join gr l on l.s = a.s and l.s_kind = a.s_kind and l.p = '{LICENCE}' and l.o = '{OPEN_LICENCE}' and l.o_kind = 'iri'
left join gr n on n.s = a.o and n.s_kind = a.o_kind and n.p = '{NAME}'
where a.p = '{AUTHOR}'
"""

KB_TRANSITIVE_CLOSURE_SQL = f"""
with recursive gr as ({KB_GRAPH_SQL}),
base as (select s, s_kind, p, o, o_kind from gr
         where p in ('{RDFS}subClassOf', '{RDFS}subPropertyOf') and s_kind <> 'literal' and o_kind <> 'literal'),
reach(s, s_kind, p, o, o_kind) as (
  select * from base
  union
  select r.s, r.s_kind, r.p, b.o, b.o_kind from reach r join base b on b.p = r.p and b.s = r.o and b.s_kind = r.o_kind
)
select distinct s, p, o from reach
"""

KB_NTRIPLES_EXPORT_SQL = rf"""
select (case when s_kind = 'iri' then '<' || s || '>' else s end) || ' <' || p || '> ' ||
       (case when o_kind = 'iri' then '<' || o || '>' when o_kind = 'bnode' then o
             else '"' || replace(replace(replace(replace(replace(o, '\', '\\'), '"', '\"'), chr(10), '\n'), chr(13), '\r'), chr(9), '\t') || '"' ||
                  (case when o_lang <> '' then '@' || o_lang when o_datatype <> '' then '^^<' || o_datatype || '>' else '' end)
        end) || ' .' as line
from ({KB_GRAPH_SQL})
"""

KB_NTRIPLES_REJECTS_SQL = rf"""
with l as (select file, line_no, regexp_replace(line, '\r$', '') as line from kb_lines)
select file, line_no, line, 'not a valid N-Triples statement' as reason
from l where not regexp_matches(line, '^[ \t]*(#|$)') and not regexp_matches(line, '{_LINE}')
"""

KB_SAMEAS_GROUPS_SQL = f"""
with recursive links as (
  select s as a, o as b from ({KB_GRAPH_SQL}) where p = '{OWL}sameAs' and s_kind <> 'literal' and o_kind <> 'literal'
), edges as (select a, b from links union select b, a from links),
reach(term, other) as (
  select a, a from edges union select a, b from edges
  union select r.term, e.b from reach r join edges e on e.a = r.other
)
select term, min(other) as canonical from reach group by term
"""

KB_SCHEMA_VIOLATIONS_SQL = f"""
with recursive gr as materialized ({KB_GRAPH_SQL}),
sub as (select s as a, o as b from gr where p in ('{RDFS}subClassOf', '{OWL}equivalentClass')
        union select o, s from gr where p = '{OWL}equivalentClass'),
up(a, b) as (select a, b from sub union select up.a, sub.b from up join sub on up.b = sub.a),
ty as (select s, s_kind, o as c from gr where p = '{RDF_TYPE}'),
inst as (select * from ty union select s, s_kind, b from ty join up on ty.c = up.a),
rules as (select s as p, o as c, case when p = '{RDFS}domain' then 'domain' else 'range' end as violation from gr
          where p in ('{RDFS}domain', '{RDFS}range') and o not in ('{RDFS}Resource', '{OWL}Thing')),
ch as (select violation, c, gr.*, case when violation = 'domain' then s else o end as n,
              case when violation = 'domain' then s_kind else o_kind end as nk from gr join rules using (p)),
bad as (
  select * from ch where nk <> 'literal' and (n, nk) in (select s, s_kind from ty) and (n, nk, c) not in (select * from inst)
  union all
  select * from ch where nk = 'literal' and c <> '{RDFS}Literal' and c <> case
    when o_lang <> '' then 'http://www.w3.org/1999/02/22-rdf-syntax-ns#langString'
    when o_datatype = '' then 'http://www.w3.org/2001/XMLSchema#string' else o_datatype end
), fn as (select *, count(*) over (partition by s, s_kind, p) as n from gr
          where p in (select s from ty where c = '{OWL}FunctionalProperty'))
select violation, c as expected, s, s_kind, p, o, o_kind, o_datatype, o_lang from bad
union all select 'functional', '', s, s_kind, p, o, o_kind, o_datatype, o_lang from fn where n > 1
"""
