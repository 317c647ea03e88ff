"""Property tests: operators against brute-force versions on small generated inputs."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortscope.operators import distributions as D
from cohortscope.operators import frequencies as FQ
from cohortscope.operators import metrics as MT
from cohortscope.operators import sampling as S

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.one_of(st.none(), st.just(float("nan")), st.integers(-5, 40).map(float),
                   st.floats(-100, 100, allow_nan=False, width=32))
rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 6)), values), max_size=40)


def _quantile(sorted_values, p):
    pos = (len(sorted_values) - 1) * p
    lo, hi = math.floor(pos), math.ceil(pos)
    return sorted_values[lo] + (pos - lo) * (sorted_values[hi] - sorted_values[lo])


def _brute_box(data, first, last):
    out = {}
    for cls in range(first, last + 1):
        xs = sorted(v for c, v in data if c == cls and v is not None and not math.isnan(v))
        if not xs:
            out[cls] = (0, None, None, None, None, None, 0)
            continue
        q1, med, q3 = (_quantile(xs, p) for p in (0.25, 0.5, 0.75))
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        inside = [x for x in xs if lo <= x <= hi]
        out[cls] = (len(xs), q1, med, q3, min(q1, min(inside)), max(q3, max(inside)),
                    sum(1 for x in xs if x < lo or x > hi))
    return out


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= 1e-6 * max(1.0, abs(b))


@SETTINGS
@given(data=rows)
def test_box_stats_match_brute_force(spark, data):
    df = spark.createDataFrame(data, "cls int, x double")
    got = {r["cls"]: r for r in D.box_stats_by_class(df, "cls", "x", 1, 5).collect()}
    want = _brute_box(data, 1, 5)
    assert set(got) == set(want)
    for cls, w in want.items():
        g = got[cls]
        assert (g["n"], g["n_outliers"]) == (w[0], w[6])
        for name, value in zip(["q1", "median", "q3", "whisker_lo", "whisker_hi"], w[1:6]):
            assert _close(g[name], value), (cls, name, g[name], value)
        if g["n"]:
            assert g["whisker_lo"] <= g["q1"] <= g["median"] <= g["q3"] <= g["whisker_hi"]


@SETTINGS
@given(data=rows)
def test_outlier_rows_match_box_counts(spark, data):
    df = spark.createDataFrame(data, "cls int, x double")
    box = {r["cls"]: r["n_outliers"] for r in D.box_stats_by_class(df, "cls", "x", 1, 5).collect()}
    out = D.box_outliers_by_class(df, "cls", "x", 1, 5).groupBy("cls").count().collect()
    assert {r["cls"]: r["count"] for r in out} == {c: n for c, n in box.items() if n}


pairs = st.lists(st.tuples(st.integers(0, 4), st.integers(0, 5)), min_size=1, max_size=40)


@SETTINGS
@given(data=pairs)
def test_classification_report_matches_brute_force(spark, data):
    df = spark.createDataFrame([(a, float(b)) for a, b in data], "label int, prediction double")
    got = {r["label"]: r for r in MT.classification_report(df, "label").collect()}
    classes = {a for a, _ in data} | {b for _, b in data}
    assert set(got) == classes
    for k in classes:
        tp = sum(1 for a, b in data if a == k and b == k)
        pred = sum(1 for _, b in data if b == k)
        sup = sum(1 for a, _ in data if a == k)
        assert got[k]["support"] == sup
        assert _close(got[k]["precision"], tp / pred if pred else 0.0)
        assert _close(got[k]["recall"], tp / sup if sup else 0.0)
        assert _close(got[k]["f1"], 2 * tp / (pred + sup) if pred + sup else 0.0)
    summary = {r["average"]: r for r in MT.classification_summary(df, "label").collect()}
    accuracy = sum(1 for a, b in data if a == b) / len(data)
    assert _close(summary["macro"]["accuracy"], accuracy)
    assert _close(summary["weighted"]["recall"], accuracy)


keys = st.lists(st.one_of(st.none(), st.sampled_from(["a", "b", "c", ""])), max_size=30)


@SETTINGS
@given(data=keys)
def test_counts_sum_to_rows(spark, data):
    df = spark.createDataFrame([(k,) for k in data], "k string")
    got = {r["k"]: r["n"] for r in FQ.count_by_level(df, "k").collect()}
    assert sum(got.values()) == len(data)
    assert got == {k: data.count(k) for k in set(data)}


@SETTINGS
@given(ids=st.lists(st.integers(0, 10**12), min_size=1, max_size=50, unique=True))
def test_keyed_split_is_disjoint_complete_and_stable(spark, ids):
    import hashlib
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    train, test = S.train_test_split(df, 0.8, 0, "id")
    tr = {r[0] for r in train.collect()}
    te = {r[0] for r in test.collect()}
    assert tr | te == set(ids) and not tr & te
    for i in ids:
        bits = int(hashlib.md5(f"0:{i}".encode()).hexdigest()[:8], 16)
        assert (i in tr) == (bits < 0.8 * 2 ** 32)


@SETTINGS
@given(data=rows)
def test_split_box_stats_match_brute_force(spark, data):
    df = spark.createDataFrame(data, "cls int, x double")
    got = {r["cls"]: r for r in D.box_stats_by_class(df, "cls", "x", 1, 5, buckets=4).collect()}
    want = _brute_box(data, 1, 5)
    for cls, w in want.items():
        g = got[cls]
        assert (g["n"], g["n_outliers"]) == (w[0], w[6])
        for name, value in zip(["q1", "median", "q3", "whisker_lo", "whisker_hi"], w[1:6]):
            assert _close(g[name], value), (cls, name, g[name], value)
