"""People and skills jobs: CSV lines to typed rows, joins, nesting and filtered counts.

Inputs are the ``person_lines`` and ``skill_lines`` tables ``(file, line_no, line)``.
Each job function takes ``(spark, folder)`` and returns a DataFrame; SQL constants
beside them state the same results for DuckDB over the raw line tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.operators.relational import count_by, filter_range, join_multiplicity, nest_children, pair_records
from skein.session import scratch_path
from skein.sinks.files import append_rows, write_json_lines
from skein.sinks.tables import append_table, create_bucketed_table
from skein.sources import csv_lines
from skein.sources.tables import load_table

NESTED_SCHEMA = "id bigint, name string, age int, numFriends int, skills array<struct<pid:bigint,skill:string,level:int>>"


def people(spark: SparkSession, folder: str) -> DataFrame:
    return csv_lines.parse_people(load_table(spark, folder, "person_lines"))


def skills(spark: SparkSession, folder: str) -> DataFrame:
    return csv_lines.parse_skills(load_table(spark, folder, "skill_lines"))


def parse_people_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed people rows, one per well-formed data line."""
    return people(spark, folder)


def parse_skills_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed skill rows, one per well-formed data line."""
    return skills(spark, folder)


def csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed people and skills lines with the reason they failed."""
    return csv_lines.csv_rejects(load_table(spark, folder, "person_lines"), load_table(spark, folder, "skill_lines"))


def quarantined_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The malformed people and skills lines as a new quarantine folder holds them."""
    return quarantine_csv_rejects(spark, folder, scratch_path(spark, "csv-rejects"))


def quarantine_csv_rejects(spark: SparkSession, folder: str, rejects_path: str) -> DataFrame:
    """Append this run's rejects to ``rejects_path`` (never overwriting) and return what the folder holds."""
    append_rows(csv_rejects(spark, folder), rejects_path)
    return spark.read.parquet(rejects_path)


def people_skills_nested(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct person row with the sorted array of its joined skill rows."""
    p = people(spark, folder).drop("file", "line_no")
    s = skills(spark, folder).drop("file", "line_no")
    return nest_children(p, s, "id", "pid", "skills", sort_by=["skill", "level", "pid"])


def write_people_skills_json(spark: SparkSession, folder: str, out_path: str) -> DataFrame:
    """Write the nested people as JSON lines ordered by id to ``out_path`` (overwriting) and read them back."""
    write_json_lines(people_skills_nested(spark, folder), out_path, order_by=["id"])
    return spark.read.schema(NESTED_SCHEMA).json(out_path)


def people_skills_nested_json(spark: SparkSession, folder: str) -> DataFrame:
    """Nested people written to a fresh folder under the checkpoint root, read back; malformed lines go to a quarantine."""
    append_rows(csv_rejects(spark, folder), scratch_path(spark, "csv-rejects"))
    return write_people_skills_json(spark, folder, scratch_path(spark, "people-json"))


def person_versions(rows: DataFrame) -> DataFrame:
    """Every version of a person: a row whose values equal those of the id's previous row (by file, line) starts none."""
    by_id = Window.partitionBy("id").orderBy("file", "line_no")
    values = F.struct("name", "age", "numFriends")
    changed = rows.withColumn("__before", F.lag(values).over(by_id)).where(F.col("__before").isNull() | ~F.col("__before").eqNullSafe(values))
    return changed.select(
        "id", F.row_number().over(by_id).alias("version"), "name", "age", "numFriends",
        F.lead("line_no").over(by_id).isNull().alias("is_current"), "file", "line_no")


def people_dimension_history(spark: SparkSession, folder: str, table: str = "people_dimension") -> DataFrame:
    """Drop and recreate the dimension table ``table``, bucketed on id, and load all versions of all people."""
    versions = person_versions(people(spark, folder))
    create_bucketed_table(spark, table, versions.schema, ["id"], 3, scratch_path(spark, "people-dimension"))
    append_table(versions, table)
    return spark.table(table)


def senior_scala_people(spark: SparkSession, folder: str) -> DataFrame:
    """Person columns of (person, skill) pairs with age > 26 and skill exactly ``scala``; duplicates stay."""
    p = people(spark, folder).drop("file", "line_no")
    s = skills(spark, folder).drop("file", "line_no")
    pairs = pair_records(p, s, ("id", "pid"), how="left", left_name="person", right_name="skill")
    kept = pairs.where((F.col("person.age") > 26) & F.col("skill").isNotNull() & (F.col("skill.skill") == "scala"))
    return kept.select("person.id", "person.name", "person.age", "person.numFriends")


def people_skill_pair_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of rows the people-skills left join produces."""
    p = people(spark, folder).select("id")
    s = skills(spark, folder).select("pid")
    return join_multiplicity(p, s, "id", "pid").agg(F.sum("matches").cast("bigint").alias("pairs"))


def teen_names(spark: SparkSession, folder: str) -> DataFrame:
    return filter_range(people(spark, folder), "age", 13, 19).select("id", "name")


def teen_count_by_age(spark: SparkSession, folder: str) -> DataFrame:
    return count_by(filter_range(people(spark, folder), "age", 13, 19), ["age"], name="people")


# DuckDB: the typed people rows, parsed with RE2 full-match expressions.
PEOPLE_ROWS_SQL = r"""
with raw as (
  select file, line_no, line,
         regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)$',
                        ['f1', 'f2', 'f3', 'f4']) as f,
         regexp_full_match(line, '("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)') as ok
  from person_lines where line <> '' and line <> 'id,name,age,numFriends'
), val as (
  select file, line_no, line, ok,
    case when f.f1 in ('', 'null') then null when f.f1 like '"%' then replace(f.f1[2:-2], '""', '"') else f.f1 end as v1,
    case when f.f2 in ('', 'null') then null when f.f2 like '"%' then replace(f.f2[2:-2], '""', '"') else f.f2 end as v2,
    case when f.f3 in ('', 'null') then null when f.f3 like '"%' then replace(f.f3[2:-2], '""', '"') else f.f3 end as v3,
    case when f.f4 in ('', 'null') then null when f.f4 like '"%' then replace(f.f4[2:-2], '""', '"') else f.f4 end as v4
  from raw
), typed as (
  select file, line_no, line, ok, v1, v2, v3, v4,
    case when regexp_full_match(v1, '-?[0-9]+') then try_cast(v1 as bigint) end as id,
    case when regexp_full_match(v3, '-?[0-9]+') then try_cast(v3 as integer) end as age,
    case when regexp_full_match(v4, '-?[0-9]+') then try_cast(v4 as integer) end as numFriends
  from val
)
select file, line_no, id, v2 as name, age, numFriends,
       (ok and id is not null and (v3 is null or age is not null) and (v4 is null or numFriends is not null)) as kept,
       line
from typed
"""

# DuckDB: the typed skill rows.
SKILLS_ROWS_SQL = r"""
with raw as (
  select file, line_no, line,
         regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)$', ['f1', 'f2', 'f3']) as f,
         regexp_full_match(line, '("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)') as ok
  from skill_lines where line <> '' and line <> 'pid,skill,level'
), val as (
  select file, line_no, line, ok,
    case when f.f1 in ('', 'null') then null when f.f1 like '"%' then replace(f.f1[2:-2], '""', '"') else f.f1 end as v1,
    case when f.f2 in ('', 'null') then null when f.f2 like '"%' then replace(f.f2[2:-2], '""', '"') else f.f2 end as v2,
    case when f.f3 in ('', 'null') then null when f.f3 like '"%' then replace(f.f3[2:-2], '""', '"') else f.f3 end as v3
  from raw
), typed as (
  select file, line_no, line, ok, v1, v2, v3,
    case when regexp_full_match(v1, '-?[0-9]+') then try_cast(v1 as bigint) end as pid,
    case when regexp_full_match(v3, '-?[0-9]+') then try_cast(v3 as integer) end as level
  from val
)
select file, line_no, pid, v2 as skill, level, (ok and pid is not null and (v3 is null or level is not null)) as kept, line
from typed
"""

PARSE_PEOPLE_CSV_SQL = f"select file, line_no, id, name, age, numFriends from ({PEOPLE_ROWS_SQL}) where kept"
PARSE_SKILLS_CSV_SQL = f"select file, line_no, pid, skill, level from ({SKILLS_ROWS_SQL}) where kept"

# DuckDB: keys of the rejected lines (the reason text is free, so it is left out of the comparison).
CSV_REJECT_KEYS_SQL = f"""
select 'people' as source, file, line_no, line from ({PEOPLE_ROWS_SQL}) where not kept
union all
select 'skills' as source, file, line_no, line from ({SKILLS_ROWS_SQL}) where not kept
"""

TEEN_NAMES_SQL = f"select id, name from ({PARSE_PEOPLE_CSV_SQL}) where age between 13 and 19"
TEEN_COUNT_BY_AGE_SQL = f"select age, count(*) as people from ({PARSE_PEOPLE_CSV_SQL}) where age between 13 and 19 group by age"

PEOPLE_SKILL_PAIR_COUNT_SQL = f"""
select count(*)::bigint as pairs
from ({PARSE_PEOPLE_CSV_SQL}) p left join ({PARSE_SKILLS_CSV_SQL}) s on s.pid = p.id
"""

SENIOR_SCALA_PEOPLE_SQL = f"""
select p.id, p.name, p.age, p.numFriends
from ({PARSE_PEOPLE_CSV_SQL}) p left join ({PARSE_SKILLS_CSV_SQL}) s on s.pid = p.id
where p.age > 26 and s.pid is not null and s.skill = 'scala'
"""

# DuckDB: nested skills rendered as one sorted string per person so results compare as text.
PEOPLE_SKILLS_NESTED_SQL = f"""
select p.id, p.name, p.age, p.numFriends,
       list({{'pid': s.pid, 'skill': s.skill, 'level': s.level}}
            order by s.skill asc nulls first, s.level asc nulls first, s.pid asc nulls first) as skills
from ({PARSE_PEOPLE_CSV_SQL}) p left join ({PARSE_SKILLS_CSV_SQL}) s on s.pid = p.id
group by p.id, p.name, p.age, p.numFriends
"""

PEOPLE_DIMENSION_HISTORY_SQL = f"""
with p as (select distinct file, line_no, id, name, age, "numFriends" from ({PARSE_PEOPLE_CSV_SQL})),
b as (select *, row_number() over w as nth, lag(name) over w as n0, lag(age) over w as a0, lag("numFriends") over w as f0
      from p window w as (partition by id order by file, line_no)),
v as (select * from b where nth = 1 or name is distinct from n0 or age is distinct from a0 or "numFriends" is distinct from f0)
select id, cast(row_number() over w as integer) as version, name, age, "numFriends",
       line_no is not distinct from last_value(line_no) over u and file = last_value(file) over u as is_current, file, line_no
from v window w as (partition by id order by file, line_no),
  u as (partition by id order by file, line_no rows between unbounded preceding and unbounded following)
"""
