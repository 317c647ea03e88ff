"""Cleaning rules for coded and integer answers."""

from pyspark.sql import functions as F

from cohortscope.functions import codes as K


def test_coded_values_are_trimmed_matched_and_respelled(spark):
    # Made-up raw spellings, as a form or CSV file might carry them.
    raw = [" f  ", "M ", "m", "X", "", None, "n/a"]
    df = spark.createDataFrame([(v,) for v in raw], "sex string")
    got = [r[0] for r in df.select(K.clean_answer("sex")).collect()]
    assert got == ["F", "M", "M", None, None, None, None]
    yn = spark.createDataFrame([(v,) for v in [" Yes ", "NO", "y", "yes"]], "romantic string")
    assert [r[0] for r in yn.select(K.clean_answer("romantic")).collect()] == ["yes", "no", None, "yes"]
    jobs = spark.createDataFrame([(v,) for v in ["AT_HOME", " Services", "doctor"]], "Mjob string")
    assert [r[0] for r in jobs.select(K.clean_answer("Mjob")).collect()] == ["at_home", "services", None]


def test_integers_outside_their_range_become_null(spark):
    df = spark.createDataFrame([(0, 55, -1, 0), (5, 3, 300, 4), (6, 1, 301, 5)],
                               "Dalc int, health int, absences int, Medu int")
    rows = df.select(*K.cleaned_answers(["Dalc", "health", "absences", "Medu"])).collect()
    assert [tuple(r) for r in rows] == [(None, None, None, 0), (5, 3, 300, 4), (None, 1, None, None)]


def test_school_years_and_bands(spark):
    df = spark.createDataFrame([(w,) for w in [0, 1, 3, 4, 6, 7]], "wave int")
    years = [r[0] for r in df.select(K.school_year_of_wave("wave")).collect()]
    assert years == [None, "2024/25", "2024/25", "2025/26", "2025/26", None]
    g = spark.createDataFrame([(x,) for x in [0, 9, 10, 11, 12, 13, 14, 15, 16, 20, None]], "g int")
    assert [r[0] for r in g.select(K.grade_band("g")).collect()] == [0, 0, 1, 1, 2, 2, 3, 3, 4, 4, None]


def test_school_codes(spark):
    df = spark.createDataFrame([("sc1234 ",), (" SC1234",)], "school_code string")
    assert {r[0] for r in df.select(K.clean_school_code()).collect()} == {"SC1234"}
    assert df.select(F.count(F.lit(1))).first()[0] == 2
