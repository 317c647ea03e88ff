"""The columns of the forecast comparison that no model decides: courses and the staff's errors."""

import pytest

from cohortscope.plans.grades import FORECASTS_CTE
from cohortscope.plans.modelling import COURSE_TEST_ROWS_SQL, compare_forecasts_with_model_from_tables
from tests.conftest import data_dir, duck

STAFF_ERRORS_SQL = f"""WITH {FORECASTS_CTE}
SELECT t.school_year, t.subject, count(*), sqrt(avg((forecast_grade - G3) ** 2)), avg(abs(forecast_grade - G3))
FROM ({COURSE_TEST_ROWS_SQL}) t JOIN fc ON fc.student_ref = t.student_ref AND fc.school_year = t.school_year
                                        AND fc.subject = t.subject
WHERE forecast_grade IS NOT NULL GROUP BY ALL"""


def test_staff_errors_equal_reference_sql(spark):
    base = data_dir("sf0.01")
    found = {(r["school_year"], r["subject"]): (r["n"], r["staff_rmse"], r["staff_mae"])
             for r in compare_forecasts_with_model_from_tables(spark, base).collect()}
    want = {(year, subject): pytest.approx(tuple(rest)) for year, subject, *rest in duck(base).execute(STAFF_ERRORS_SQL).fetchall()}
    assert found == want and len(found) == 4
