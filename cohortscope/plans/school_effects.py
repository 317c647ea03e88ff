"""Which schools bring students further than their first-period grades suggest."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.plans.grades import current_course_grades
from cohortscope.session import materialize
from cohortscope.sources import read_table


class SharedVariance:
    """The model G3 = level + slope * G1 + school effect + rest, given the ratio of the two variances.

    The likelihood needs no courses and no single schools: only, for every number of courses that a school
    may have, how many schools have it and the summed products of their totals.
    """

    def __init__(self, sizes: np.ndarray, schools: np.ndarray, between: np.ndarray, within: np.ndarray):
        self._sizes, self._schools, self._between, self._within = sizes, schools, between, within
        self._courses = sizes @ schools

    def fit(self, ratio: float) -> tuple[float, np.ndarray]:
        """-2 log likelihood (but for a constant) and (levels..., slope), if rests vary ``ratio`` times as much."""
        products = self._within - np.tensordot(1 / (self._sizes + ratio), self._between, 1)
        coefficients = np.linalg.lstsq(products[:-1, :-1], products[:-1, -1])[0]
        rest = max(products[-1, -1] - products[:-1, -1] @ coefficients, 1e-9)
        return self._courses * np.log(rest) + self._schools @ np.log1p(self._sizes / ratio), coefficients

    def most_likely(self) -> tuple[float, np.ndarray]:
        """The ratio of greatest likelihood (infinite if schools don't differ) with its coefficients."""
        logs = np.linspace(-12, 25, 149)
        for _ in range(6):  # look closer around the best of the values tried
            best = int(np.argmin([self.fit(np.exp(x))[0] for x in logs]))
            logs = np.linspace(logs[max(best - 1, 0)], logs[min(best + 1, len(logs) - 1)], 21)
        ratio = float(np.exp(logs[10]))
        if self.fit(np.inf)[0] <= self.fit(ratio)[0] + 1e-9:
            ratio = np.inf
        return ratio, self.fit(ratio)[1]


def school_grade_effects(grades: DataFrame) -> DataFrame:
    """(school_code, n_courses, mean_g3, effect): grade points that a school adds, shrunk where it has few courses.

    Levels per school year and subject, the slope and both variances are those of maximum likelihood.  If the
    variance between schools is 0, so is every effect.
    """
    courses = current_course_grades(grades).where("G1 is not null and G3 is not null").select(
        "school_code", F.struct("school_year", "subject").alias("course"), "G1", "G3")
    levels = [r["course"] for r in courses.select("course").distinct().orderBy("course").collect()]  # two for each year
    is_level = [(F.col("course.school_year") == year) & (F.col("course.subject") == subject) for year, subject in levels]
    terms = [*[F.when(own, 1.0).otherwise(0.0) for own in is_level], F.col("G1").cast("double"), F.col("G3").cast("double")]
    names = [f"t{i}" for i in range(len(terms))]
    schools = materialize(courses.select("school_code", *[t.alias(n) for t, n in zip(terms, names)]).groupBy("school_code")
                          .agg(F.count(F.lit(1)).alias("n_courses"), *[F.sum(n).alias(n) for n in names]))

    places = [(i, j) for i in range(len(terms)) for j in range(i + 1)]

    def products() -> list:
        return [F.sum(F.col(names[i]) * F.col(names[j])).alias(f"p{i}_{j}") for i, j in places]

    def matrix(row) -> np.ndarray:
        found = np.zeros((len(terms), len(terms)))
        for i, j in places:
            found[i, j] = found[j, i] = row[f"p{i}_{j}"] or 0.0
        return found

    within = courses.select(*[t.alias(n) for t, n in zip(terms, names)]).agg(*products()).first()
    # At most one row for each number of courses a school has: fewer than the root of twice all courses.
    by_size = schools.groupBy("n_courses").agg(F.count(F.lit(1)).alias("schools"), *products()).collect()
    if not by_size:
        return schools.selectExpr("school_code", "n_courses", "0D mean_g3", "0D effect")
    ratio, coefficients = SharedVariance(
        np.array([r["n_courses"] for r in by_size], float), np.array([r["schools"] for r in by_size], float),
        np.array([matrix(r) for r in by_size]), matrix(within)).most_likely()
    expected = sum((F.col(n) * float(c) for n, c in zip(names, coefficients)), F.lit(0.0))
    total = F.col(names[-1])
    return schools.select("school_code", "n_courses", (total / F.col("n_courses")).alias("mean_g3"),
                          ((total - expected) / (F.col("n_courses") + F.lit(ratio))).alias("effect"))


def school_grade_effects_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """School effects over all current course grades."""
    return school_grade_effects(read_table(spark, base_dir, "grade_records"))
