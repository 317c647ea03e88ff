"""Alerts for overdue grades: whole tables, restarts, and rows out of order."""

import os
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from cohortscope.streaming import alerts as A
from tests.conftest import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alerts_match_reference_sql(spark, scale):
    base = data_dir(scale)
    found = A.overdue_grade_alerts_from_tables(spark, base)
    assert_same_rows(found, duck(base), A.OVERDUE_GRADE_ALERTS_SQL)
    assert found.count() > 0


def test_alerts_across_restarts_and_late_files(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    for parts in ((2,), (0, 1)):  # the latest rows first, and a restart before the others
        for name in ("grade_forecasts", "grade_records"):
            table = pq.read_table(os.path.join(sf0001, f"{name}.parquet"))
            third = table.num_rows // 3
            for i in parts:
                pq.write_table(table.slice(i * third, third if i < 2 else None), tmp_path / f"{name}-{i}.parquet")
        A.run_overdue_grade_alerts(spark, str(tmp_path), out, max_files_per_trigger=1)
    assert_same_rows(A.current_alerts(spark, out), duck(sf0001), A.OVERDUE_GRADE_ALERTS_SQL)


def test_one_alert_per_course_at_the_right_time(spark):
    start = datetime(2025, 1, 1)

    def day(n):
        return start + timedelta(days=n)

    # Made-up courses: graded in time, on the last day, late, never, not yet due, and with an invalid grade only.
    forecasts = [("in time", 0), ("last day", 0), ("late", 5), ("late", 0), ("never", 0), ("not due", 30), ("invalid", 0)]
    grades = [("in time", 20, 0), ("last day", 75, 9), ("late", 76, 12), ("late", 90, 13), ("invalid", 10, 21),
              ("invalid", 11, None), ("other", 100, 15)]
    made = spark.createDataFrame([(s, "2024/25", "language", day(n)) for s, n in forecasts],
                                 "student_ref string, school_year string, subject string, made_at timestamp")
    recorded = spark.createDataFrame([(s, "2024/25", "language", day(n), g) for s, n, g in grades],
                                     "student_ref string, school_year string, subject string, recorded_at timestamp, G3 int")
    found = A.overdue_alerts(A.course_progress(made, recorded)).collect()
    assert sorted((r["student_ref"], r["due_at"], r["graded_at"]) for r in found) == [
        ("invalid", day(75), None), ("late", day(75), day(76)), ("never", day(75), None)]
