"""Shared fragments of the reference SQL that tests run on DuckDB.

The reference SQL states what a query returns in plain SQL over the input
tables (registered as views under their table names); the test suite runs it
on DuckDB and compares the result with the Spark job.  Doubles are compared
with a tolerance, never rounded inside the SQL.
"""

# Current survey forms: per (student_ref, wave) the latest submitted_at, ties to the larger response_id.
CURRENT_FORMS = """cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY student_ref, wave
                                 ORDER BY submitted_at DESC, response_id DESC) AS rn
    FROM survey_responses) WHERE rn = 1)"""


def box_sql(values: str, cls: str, first: int | None = None, last: int | None = None,
            groups: str | None = None) -> str:
    """Tukey box statistics of ``x`` per ``cls`` from a ``values`` CTE body with columns (cls, x).

    With ``first``/``last`` every class of the range appears; otherwise
    ``groups`` is a query listing the groups to report (one column ``cls``).
    """
    if groups is None:
        groups = f"SELECT CAST(r AS INTEGER) AS cls FROM range({first}, {last + 1}) t(r)"
    return f"""v AS ({values}),
q AS (SELECT cls, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS med,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY cls),
f AS (SELECT *, q1 - 1.5::DOUBLE * (q3 - q1) AS lo, q3 + 1.5::DOUBLE * (q3 - q1) AS hi FROM q),
w AS (SELECT f.cls, any_value(f.n) AS n, any_value(f.q1) AS q1, any_value(f.med) AS med,
             any_value(f.q3) AS q3,
             least(any_value(f.q1), min(v.x) FILTER (WHERE v.x >= f.lo AND v.x <= f.hi)) AS wl,
             greatest(any_value(f.q3), max(v.x) FILTER (WHERE v.x >= f.lo AND v.x <= f.hi)) AS wh,
             count(*) FILTER (WHERE v.x < f.lo OR v.x > f.hi) AS nout
      FROM f JOIN v ON f.cls = v.cls GROUP BY f.cls),
g AS ({groups})
SELECT g.cls AS {cls}, coalesce(w.n, 0)::BIGINT AS n, w.q1 AS q1, w.med AS median, w.q3 AS q3,
       w.wl AS whisker_lo, w.wh AS whisker_hi, coalesce(w.nout, 0)::BIGINT AS n_outliers
FROM g LEFT JOIN w ON g.cls = w.cls"""


def two_measures(source: str, group: str | None) -> str:
    """Counts by (measure, level[, group]) for Dalc and Walc from a CTE named ``source``."""
    g = f", {group}" if group else ""
    return f"""SELECT 'Dalc' AS measure, Dalc AS level{g}, count(*) AS n FROM {source} GROUP BY ALL
UNION ALL
SELECT 'Walc' AS measure, Walc AS level{g}, count(*) AS n FROM {source} GROUP BY ALL"""
