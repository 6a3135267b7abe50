"""Typed people and skills records from raw CSV lines, with a reject path.

Each input row is one line of a CSV file: ``(file, line_no, line)``.  Lines are
parsed against a fixed schema; header and empty lines are skipped, every other
line either becomes a typed row or a reject naming its reason.  Both outcomes
come from one classification pass, so kept rows plus rejects always add up to
the non-empty, non-header lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.functions import csv as csvf
from skein.functions.extract import extract_once

PEOPLE_HEADER = "id,name,age,numFriends"
SKILLS_HEADER = "pid,skill,level"

PEOPLE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("numFriends", T.IntegerType()),
    ]
)
SKILLS_SCHEMA = T.StructType(
    [
        T.StructField("pid", T.LongType(), False),
        T.StructField("skill", T.StringType()),
        T.StructField("level", T.IntegerType()),
    ]
)
REJECT_COLUMNS = ["source", "file", "line_no", "line", "reason"]


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The message of the first failing check, NULL when every check passes."""
    out = F.lit(None).cast("string")
    for failed, message in reversed(checks):
        out = F.when(failed, F.lit(message)).otherwise(out)
    return out


def _classify(lines: DataFrame, header: str, schema: T.StructType) -> DataFrame:
    """One row per non-empty, non-header line: typed fields plus ``reason`` (NULL when the line is kept)."""
    n = len(schema.fields)
    line = F.col("line")
    body = lines.where((line != "") & (line != header))
    # Two projections: each line is matched once, then the fields are read from the extracted array.
    body = extract_once(body, __shaped=line.rlike(csvf.record_pattern(n)), __raw=csvf.split_record(line))
    raw = F.col("__raw")
    shaped = F.col("__shaped")
    cols = [F.col("file"), F.col("line_no"), line]
    checks: list[tuple[Column, str]] = []
    typed = []
    for i, field in enumerate(schema.fields):
        raw_i = F.when(shaped, F.get(raw, i))
        text = csvf.null_if_blank_or_null(raw_i, csvf.unquote_doubled(raw_i))
        if isinstance(field.dataType, T.StringType):
            value = text
        else:
            value = csvf.strict_integer(text, field.dataType.simpleString())
            checks.append((text.isNotNull() & value.isNull(), f"{field.name} is not an integer that fits {field.dataType.simpleString()}"))
        if not field.nullable:
            checks.append((shaped & text.isNull(), f"missing {field.name}"))
        typed.append(value.alias(field.name))
    count_reason = F.concat(
        F.lit(f"expected {n} fields, found "), csvf.field_count(line).cast("string"), F.lit(" or unbalanced quotes")
    )
    reason = F.when(~shaped, count_reason).otherwise(_first_failure(checks))
    return body.select(*cols, *typed, reason.alias("reason"))


def classify_people(person_lines: DataFrame) -> DataFrame:
    return _classify(person_lines, PEOPLE_HEADER, PEOPLE_SCHEMA)


def classify_skills(skill_lines: DataFrame) -> DataFrame:
    return _classify(skill_lines, SKILLS_HEADER, SKILLS_SCHEMA)


def _kept(classified: DataFrame, schema: T.StructType) -> DataFrame:
    names = [f.name for f in schema.fields]
    return classified.where(F.col("reason").isNull()).select("file", "line_no", *names)


def _rejected(classified: DataFrame, source: str) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(F.lit(source).alias("source"), "file", "line_no", "line", "reason")


def parse_people(person_lines: DataFrame) -> DataFrame:
    """People rows ``(file, line_no, id, name, age, numFriends)`` from CSV lines; malformed lines dropped."""
    return _kept(classify_people(person_lines), PEOPLE_SCHEMA)


def parse_skills(skill_lines: DataFrame) -> DataFrame:
    """Skill rows ``(file, line_no, pid, skill, level)`` from CSV lines; malformed lines dropped."""
    return _kept(classify_skills(skill_lines), SKILLS_SCHEMA)


def people_rejects(person_lines: DataFrame) -> DataFrame:
    return _rejected(classify_people(person_lines), "people")


def skills_rejects(skill_lines: DataFrame) -> DataFrame:
    return _rejected(classify_skills(skill_lines), "skills")


def csv_rejects(person_lines: DataFrame, skill_lines: DataFrame) -> DataFrame:
    """Rejected people and skills lines ``(source, file, line_no, line, reason)``."""
    return people_rejects(person_lines).unionByName(skills_rejects(skill_lines))


def read_people_csv(spark, path: str) -> DataFrame:
    """Typed people rows from CSV files under ``path`` (header and malformed lines dropped)."""
    from skein.sources.tables import read_lines

    return parse_people(read_lines(spark, path))


def read_skills_csv(spark, path: str) -> DataFrame:
    """Typed skill rows from CSV files under ``path`` (header and malformed lines dropped)."""
    from skein.sources.tables import read_lines

    return parse_skills(read_lines(spark, path))
