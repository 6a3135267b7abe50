"""Jobs over tab-separated facts (``fact_lines``): reading and Horn-rule mining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.operators.fixpoint import write_round_table
from skein.operators.rules import apply_rules, mine_rules, rule_lines
from skein.session import scratch_path
from skein.sources import facts as fs
from skein.sources.tables import load_table


def read_fact_tsv(spark: SparkSession, folder: str) -> DataFrame:
    return fs.read_facts(load_table(spark, folder, "fact_lines"))


def fact_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return fs.fact_rejects(load_table(spark, folder, "fact_lines"))


def write_rules(rules: DataFrame, path: str) -> None:
    rule_lines(rules).write.mode("overwrite").text(path)


def mine_horn_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules with head coverage >= 0.01 and PCA confidence >= 0.1, also written as text lines."""
    rules = mine_rules(read_fact_tsv(spark, folder), 0.01, 0.1)
    write_rules(rules, scratch_path(spark, "rules"))
    return rules


def fact_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Facts that are missing but predicted by the mined rules, with a confidence for each."""
    return apply_rules(read_fact_tsv(spark, folder), write_round_table(mine_horn_rules(spark, folder)))


READ_FACT_TSV_SQL = r"""
with l as (select file, line_no, regexp_replace(line, '\r$', '') as line from fact_lines),
k as (select file, line_no, string_split(line, chr(9)) as f from l where line <> '' and not starts_with(line, '#'))
select file, line_no, f[1] as s, f[2] as p, f[3] as o from k where len(f) >= 3
"""

# DuckDB: the facts and every distinct pair (x, y) of each rule body.
_BODIES_SQL = f"""f as (select distinct s, p, o from ({READ_FACT_TSV_SQL})),
xy as (select s as x, o as y, p || '(x,y)' as atom from f union select o, s, p || '(y,x)' from f),
xz as (select s as x, o as z, p || '(x,z)' as a1 from f union all select o, s, p || '(z,x)' from f),
zy as (select s as z, o as y, p || '(z,y)' as a2 from f union all select o, s, p || '(y,z)' from f),
bodies as (
  select x, y, [atom] as body from xy
  union select a.x, a.y, [a.atom, b.atom] from xy a join xy b on a.x = b.x and a.y = b.y and a.atom < b.atom
  union select xz.x, zy.y, list_sort([a1, a2]) from xz join zy on xz.z = zy.z
)"""

# DuckDB: the same rule scores by brute force over every (head, body) candidate.
MINE_HORN_RULES_SQL = f"""
with {_BODIES_SQL},
heads as (select s as x, o as y, p || '(x,y)' as head from f),
hsize as (select head, count(*) as n from heads group by head),
hsub as (select distinct s as x, p || '(x,y)' as head from f),
sup as (select h.head, b.body, count(*) as support from bodies b join heads h on h.x = b.x and h.y = b.y
        where not list_contains(b.body, h.head) group by all),
pca as (select h.head, b.body, count(*) as pairs from bodies b join hsub h on h.x = b.x
        where not list_contains(b.body, h.head) group by all)
select sup.head, sup.body, sup.support, sup.support / hsize.n as head_coverage, sup.support / pca.pairs as pca_confidence
from sup join hsize using (head) join pca using (head, body)
where sup.support / hsize.n >= 0.01 and sup.support / pca.pairs >= 0.1
"""

FACT_COMPLETION_SQL = f"""
with rules as materialized ({MINE_HORN_RULES_SQL}), {_BODIES_SQL},
found as (select x as s, regexp_replace(head, '\\(x,y\\)$', '') as p, y as o, pca_confidence from bodies join rules using (body))
select s, p, o, count(*) as rules, max(pca_confidence) as confidence
from found where (s, p, o) not in (select s, p, o from f) group by s, p, o
"""

FACT_REJECTS_SQL = r"""
with l as (select file, line_no, regexp_replace(line, '\r$', '') as line from fact_lines)
select file, line_no, line, 'expected 3 tab-separated fields, found ' || len(string_split(line, chr(9))) as reason
from l where line <> '' and not starts_with(line, '#') and len(string_split(line, chr(9))) < 3
"""
