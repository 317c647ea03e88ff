"""The named student-survey analyses.

Each analysis answers one question about alcohol use, health, absences and
family background over the *current* survey forms (per student and wave the
latest form).  Results are long-format tables that a chart or a report can
read directly; NULL answers are kept as their own group so that every count
table sums to the number of current forms.

``survey_analysis_suite`` runs all eight in one pass: the current forms are
aggregated once with grouping sets (one scan, one shuffle) and every analysis
is then derived from that small aggregate.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortscope.functions.codes import clean_school_code, normalise_code
from cohortscope.operators.distributions import (
    box_stats_by_class,
    box_stats_by_class_from_histogram,
    box_stats_from_histogram,
)
from cohortscope.operators.frequencies import compare_measures, count_by_pair, counts_with_group_mean
from cohortscope.operators.latest import current_forms
from cohortscope.plans.sql_text import CURRENT_FORMS, box_sql, two_measures
from cohortscope.session import materialize, work_path
from cohortscope.sources import read_table

ALCOHOL = ["Dalc", "Walc"]


def _sex(col="sex"):
    return normalise_code(col, ("F", "M")).alias("sex")


def _romantic(col="romantic"):
    return normalise_code(col, ("yes", "no")).alias("romantic")


def alcohol_by_sex(responses: DataFrame) -> DataFrame:
    """Counts by (measure, level, sex) over current forms; sex normalised to F / M / NULL."""
    forms = current_forms(responses).select("Dalc", "Walc", _sex())
    return compare_measures(forms, ALCOHOL, ["sex"])


def alcohol_workday_vs_weekend(responses: DataFrame) -> DataFrame:
    """Counts of Dalc and of Walc levels on one axis: ``measure, level, n``."""
    forms = current_forms(responses).select(*ALCOHOL)
    return compare_measures(forms, ALCOHOL)


def alcohol_by_freetime(responses: DataFrame) -> DataFrame:
    """Counts by (measure, level, freetime) over current forms."""
    forms = current_forms(responses).select("Dalc", "Walc", "freetime")
    return compare_measures(forms, ALCOHOL, ["freetime"])


def alcohol_by_health(responses: DataFrame) -> DataFrame:
    """Two-way counts of workday alcohol level and health."""
    forms = current_forms(responses).select("Dalc", "health")
    return count_by_pair(forms, "Dalc", "health")


def alcohol_by_relationship(responses: DataFrame) -> DataFrame:
    """Counts by (measure, level, romantic); romantic normalised to yes / no / NULL."""
    forms = current_forms(responses).select("Dalc", "Walc", _romantic())
    return compare_measures(forms, ALCOHOL, ["romantic"])


def alcohol_by_parent_education(responses: DataFrame) -> DataFrame:
    """Counts per (parent, education, Dalc) with the mean Dalc per (parent, education)."""
    forms = current_forms(responses).select("Dalc", "Medu", "Fedu")
    long = forms.unpivot(["Dalc"], ["Medu", "Fedu"], "parent", "education")
    return counts_with_group_mean(long, ["parent", "education"], "Dalc", "mean_dalc").select(
        "parent", "education", "Dalc", "n", "mean_dalc")


def absences_by_class(responses: DataFrame, by: str = "Dalc", first: int = 1, last: int = 5) -> DataFrame:
    """Box statistics of absences per level of ``by`` (workday alcohol by default)."""
    forms = current_forms(responses).select(by, "absences")
    return box_stats_by_class(forms, by, "absences", first, last)


def absences_by_health(responses: DataFrame) -> DataFrame:
    """Box statistics of absences per health level 1..5."""
    return absences_by_class(responses, "health", 1, 5)


def absences_by_failures(responses: DataFrame) -> DataFrame:
    """Box statistics of absences per number of past failures 0..3."""
    return absences_by_class(responses, "failures", 0, 3)


def alcohol_by_district(responses: DataFrame, schools: DataFrame) -> DataFrame:
    """Counts by (measure, level, district); unknown school codes have a NULL district.

    The school register is a dimension table (one row per school), joined on
    the cleaned code; the planner broadcasts it when its size allows.
    """
    forms = current_forms(responses).select("Dalc", "Walc", clean_school_code().alias("school_code"))
    register = schools.select("school_code", "district")
    located = forms.join(register, on="school_code", how="left")
    return compare_measures(located, ALCOHOL, ["district"])


def absences_box_by_school(responses: DataFrame) -> DataFrame:
    """Box statistics of absences (0..300) for every school with a current form.

    Out-of-range and missing absences enter the histogram as NULL values, so a
    school whose forms carry no valid absences still gets its row (n = 0)
    without a second pass over the forms.
    """
    forms = current_forms(responses).select(clean_school_code().alias("school_code"), "absences")
    valid = F.when(F.col("absences").between(0, 300), F.col("absences").cast("double"))
    hist = forms.groupBy("school_code", valid.alias("__v")).agg(F.count(F.lit(1)).alias("__c"))
    return box_stats_from_histogram(hist, ["school_code"])


def absences_box_by_district(responses: DataFrame, schools: DataFrame) -> DataFrame:
    """Box statistics of absences (0..300) per district of the current forms' schools.

    Forms of schools missing from the register fall under a NULL district.
    Districts are few and large, so each one's histogram (one row per distinct
    absence count) is what a task holds, never its rows.
    """
    forms = current_forms(responses).select(clean_school_code().alias("school_code"), "absences")
    located = forms.join(schools.select("school_code", "district"), on="school_code", how="left")
    valid = F.when(F.col("absences").between(0, 300), F.col("absences").cast("double"))
    hist = located.groupBy("district", valid.alias("__v")).agg(F.count(F.lit(1)).alias("__c"))
    return box_stats_from_histogram(hist, ["district"])


# --- the suite: all eight analyses from one grouping-sets aggregation -------------

_SUITE_SETS = {
    "dalc_sex": ["Dalc", "sex"], "walc_sex": ["Walc", "sex"],
    "dalc": ["Dalc"], "walc": ["Walc"],
    "dalc_freetime": ["Dalc", "freetime"], "walc_freetime": ["Walc", "freetime"],
    "dalc_health": ["Dalc", "health"],
    "dalc_romantic": ["Dalc", "romantic"], "walc_romantic": ["Walc", "romantic"],
    "medu_dalc": ["Medu", "Dalc"], "fedu_dalc": ["Fedu", "Dalc"],
    "dalc_absences": ["Dalc", "absences"], "health_absences": ["health", "absences"],
}
_SUITE_COLUMNS = ["Dalc", "Walc", "sex", "freetime", "health", "romantic", "Medu", "Fedu", "absences"]


def survey_count_cube(responses: DataFrame) -> DataFrame:
    """Counts of current forms for every grouping the eight analyses need, in one aggregation.

    Returns the grouping columns, ``set_id`` (the ``grouping_id`` of the
    grouping set) and ``n``; a column outside its grouping set is NULL there.
    """
    forms = current_forms(responses).select(
        "Dalc", "Walc", _sex(), "freetime", "health", _romantic(), "Medu", "Fedu", "absences")
    sets = [[F.col(c) for c in cols] for cols in _SUITE_SETS.values()]
    return (forms.groupingSets(sets, *[F.col(c) for c in _SUITE_COLUMNS])
            .agg(F.grouping_id().alias("set_id"), F.count(F.lit(1)).alias("n")))


def _set_id(cols) -> int:
    # grouping_id sets bit (k - 1 - i) when the i-th grouping column is absent.
    k = len(_SUITE_COLUMNS)
    return sum(1 << (k - 1 - i) for i, c in enumerate(_SUITE_COLUMNS) if c not in cols)


def _expand_counts(cube: DataFrame, name: str, measure_col: str, group: list[str]) -> DataFrame:
    part = cube.where(F.col("set_id") == _set_id(_SUITE_SETS[name]))
    return part.select(F.lit(measure_col).alias("measure"), F.col(measure_col).alias("level"),
                       *[F.col(g) for g in group], "n")


def suite_tables(cube: DataFrame) -> dict[str, DataFrame]:
    """Derive the eight analyses (plus the failures-free absences boxes) from the count cube."""
    def two(prefix_d, prefix_w, group):
        return _expand_counts(cube, prefix_d, "Dalc", group).unionByName(
            _expand_counts(cube, prefix_w, "Walc", group))

    tables = {
        "alcohol_by_sex": two("dalc_sex", "walc_sex", ["sex"]),
        "alcohol_workday_vs_weekend": two("dalc", "walc", []),
        "alcohol_by_freetime": two("dalc_freetime", "walc_freetime", ["freetime"]),
        "alcohol_by_health": cube.where(F.col("set_id") == _set_id(_SUITE_SETS["dalc_health"]))
                                 .select("Dalc", "health", "n"),
        "alcohol_by_relationship": two("dalc_romantic", "walc_romantic", ["romantic"]),
    }
    parents = []
    for parent, name in (("Medu", "medu_dalc"), ("Fedu", "fedu_dalc")):
        part = cube.where(F.col("set_id") == _set_id(_SUITE_SETS[name]))
        parents.append(part.select(F.lit(parent).alias("parent"), F.col(parent).alias("education"), "Dalc", "n"))
    long = parents[0].unionByName(parents[1])
    per_group = Window.partitionBy("parent", "education")
    tables["alcohol_by_parent_education"] = long.withColumn(
        "mean_dalc",
        F.sum(F.col("Dalc").cast("double") * F.col("n")).over(per_group)
        / F.sum(F.when(F.col("Dalc").isNotNull(), F.col("n"))).over(per_group))
    for table, by, name in (("absences_by_class", "Dalc", "dalc_absences"),
                            ("absences_by_health", "health", "health_absences")):
        hist = cube.where(F.col("set_id") == _set_id(_SUITE_SETS[name])).select(by, "absences", "n")
        tables[table] = box_stats_by_class_from_histogram(hist, by, "absences", "n", 1, 5)
    return tables


def survey_analysis_suite(spark: SparkSession, responses: DataFrame, out_dir: str) -> dict[str, str]:
    """Run the eight named analyses on the current survey and write each result table.

    The count cube is checkpointed (it is small: one row per observed
    combination), so the raw forms are scanned exactly once.
    """
    cube = materialize(survey_count_cube(responses))
    written = {}
    for name, table in suite_tables(cube).items():
        path = os.path.join(out_dir, name)
        table.write.mode("overwrite").parquet(path)
        written[name] = path
    return written


# --- (spark, base_dir) entry points --------------------------------------------------

def _responses(spark, base_dir):
    return read_table(spark, base_dir, "survey_responses")


def alcohol_by_sex_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workday and weekend alcohol levels by sex over current forms."""
    return alcohol_by_sex(_responses(spark, base_dir))


def alcohol_workday_vs_weekend_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequencies of workday and weekend alcohol levels on one axis."""
    return alcohol_workday_vs_weekend(_responses(spark, base_dir))


def alcohol_by_freetime_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workday and weekend alcohol levels against free time."""
    return alcohol_by_freetime(_responses(spark, base_dir))


def alcohol_by_health_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-way counts of workday alcohol level and health."""
    return alcohol_by_health(_responses(spark, base_dir))


def alcohol_by_relationship_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workday and weekend alcohol levels by romantic relationship status."""
    return alcohol_by_relationship(_responses(spark, base_dir))


def alcohol_by_parent_education_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workday alcohol against mother's and father's education."""
    return alcohol_by_parent_education(_responses(spark, base_dir))


def absences_by_class_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box statistics of absences per workday alcohol level 1..5."""
    return absences_by_class(_responses(spark, base_dir))


def absences_by_health_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box statistics of absences per health level 1..5."""
    return absences_by_health(_responses(spark, base_dir))


def absences_by_failures_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box statistics of absences per number of past failures 0..3."""
    return absences_by_failures(_responses(spark, base_dir))


def alcohol_by_district_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workday and weekend alcohol levels per school district."""
    return alcohol_by_district(_responses(spark, base_dir), read_table(spark, base_dir, "schools"))


def absences_box_by_district_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box statistics of absences per district."""
    return absences_box_by_district(_responses(spark, base_dir), read_table(spark, base_dir, "schools"))


def absences_box_by_school_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box statistics of absences for every school with a current form."""
    return absences_box_by_school(_responses(spark, base_dir))


# --- reference SQL (DuckDB) -----------------------------------------------------------


ALCOHOL_BY_SEX_SQL = f"""WITH {CURRENT_FORMS},
s AS (SELECT Dalc, Walc, CASE upper(trim(sex)) WHEN 'F' THEN 'F' WHEN 'M' THEN 'M' END AS sex FROM cur)
{two_measures('s', 'sex')}"""

ALCOHOL_WORKDAY_VS_WEEKEND_SQL = f"""WITH {CURRENT_FORMS}
{two_measures('cur', None)}"""

ALCOHOL_BY_FREETIME_SQL = f"""WITH {CURRENT_FORMS}
{two_measures('cur', 'freetime')}"""

ALCOHOL_BY_HEALTH_SQL = f"""WITH {CURRENT_FORMS}
SELECT Dalc, health, count(*) AS n FROM cur GROUP BY ALL"""

ALCOHOL_BY_RELATIONSHIP_SQL = f"""WITH {CURRENT_FORMS},
s AS (SELECT Dalc, Walc,
             CASE lower(trim(romantic)) WHEN 'yes' THEN 'yes' WHEN 'no' THEN 'no' END AS romantic FROM cur)
{two_measures('s', 'romantic')}"""

ALCOHOL_BY_PARENT_EDUCATION_SQL = f"""WITH {CURRENT_FORMS},
p AS (SELECT 'Medu' AS parent, Medu AS education, Dalc FROM cur
      UNION ALL SELECT 'Fedu', Fedu, Dalc FROM cur),
c AS (SELECT parent, education, Dalc, count(*) AS n FROM p GROUP BY ALL),
m AS (SELECT parent, education, avg(Dalc) AS mean_dalc FROM p GROUP BY ALL)
SELECT c.parent, c.education, c.Dalc, c.n, m.mean_dalc
FROM c JOIN m ON c.parent = m.parent AND c.education IS NOT DISTINCT FROM m.education"""

ABSENCES_BY_CLASS_SQL = f"""WITH {CURRENT_FORMS},
{box_sql("SELECT Dalc AS cls, CAST(absences AS DOUBLE) AS x FROM cur WHERE Dalc BETWEEN 1 AND 5 AND absences IS NOT NULL", "Dalc", 1, 5)}"""

ABSENCES_BY_HEALTH_SQL = f"""WITH {CURRENT_FORMS},
{box_sql("SELECT health AS cls, CAST(absences AS DOUBLE) AS x FROM cur WHERE health BETWEEN 1 AND 5 AND absences IS NOT NULL", "health", 1, 5)}"""

ABSENCES_BY_FAILURES_SQL = f"""WITH {CURRENT_FORMS},
{box_sql("SELECT failures AS cls, CAST(absences AS DOUBLE) AS x FROM cur WHERE failures BETWEEN 0 AND 3 AND absences IS NOT NULL", "failures", 0, 3)}"""

ALCOHOL_BY_DISTRICT_SQL = f"""WITH {CURRENT_FORMS},
s AS (SELECT c.Dalc, c.Walc, sc.district FROM cur c
      LEFT JOIN schools sc ON upper(trim(c.school_code)) = sc.school_code)
{two_measures('s', 'district')}"""

ABSENCES_BOX_BY_DISTRICT_SQL = f"""WITH {CURRENT_FORMS},
cs AS (SELECT s.district AS cls, c.absences FROM cur c LEFT JOIN schools s ON upper(trim(c.school_code)) = s.school_code),
{box_sql("SELECT cls, CAST(absences AS DOUBLE) AS x FROM cs WHERE absences BETWEEN 0 AND 300", "district", groups="SELECT DISTINCT cls FROM cs")}"""

ABSENCES_BOX_BY_SCHOOL_SQL = f"""WITH {CURRENT_FORMS},
cs AS (SELECT upper(trim(school_code)) AS cls, absences FROM cur),
{box_sql("SELECT cls, CAST(absences AS DOUBLE) AS x FROM cs WHERE absences BETWEEN 0 AND 300", "school_code", groups="SELECT DISTINCT cls FROM cs")}"""


def survey_analysis_suite_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the suite into a fresh work folder; one row per written table with its row count."""
    written = survey_analysis_suite(spark, _responses(spark, base_dir), work_path(spark, "survey_analysis_suite"))
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("analysis"), F.lit(path).alias("path"), "rows")
             for name, path in written.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
