"""Keyed merges: any ordered split of a log gives the whole-log result and a dict model's."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mercato.operators.merge import current_rows, first_arrivals, insert_if_absent, upsert_columns

SCHEMA = "k string, a int, b int, received_at long, topic_partition int, topic_offset long"

logs = st.lists(st.tuples(st.sampled_from(["x", "y", "z", None]), st.integers(0, 3),
                          st.one_of(st.none(), st.integers(0, 3))), min_size=1, max_size=12)


def frame(spark, log):
    return spark.createDataFrame([(k, a, b, i, 0, i) for i, (k, a, b) in enumerate(log)], SCHEMA)


def model(log, mutable):
    out = {}
    for k, a, b in log:
        if k is None:
            continue
        if k not in out:
            out[k] = {"a": a, "b": b}
        elif mutable:
            out[k]["b"] = b
    return {k: (v["a"], v["b"]) for k, v in out.items()}


def as_dict(df):
    return {r.k: (r.a, r.b) for r in df.collect()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(log=logs, cut=st.integers(0, 12))
def test_first_write_wins_under_any_split(spark, log, cut):
    cut = min(cut, len(log))
    whole = first_arrivals(frame(spark, log), "k")
    assert as_dict(whole) == model(log, False)
    df = frame(spark, log)
    early, late = df.where(f"received_at < {cut}"), df.where(f"received_at >= {cut}")
    merged = insert_if_absent(first_arrivals(early, "k"), late, "k")
    assert as_dict(merged) == model(log, False)
    replay = insert_if_absent(merged, late, "k")
    assert as_dict(replay) == model(log, False)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(log=logs, cut=st.integers(0, 12))
def test_partial_upsert_under_any_split(spark, log, cut):
    cut = min(cut, len(log))
    df = frame(spark, log)
    assert as_dict(current_rows(df, "k", ["b"])) == model(log, True)
    early, late = df.where(f"received_at < {cut}"), df.where(f"received_at >= {cut}")
    merged = upsert_columns(current_rows(early, "k", ["b"]), late, "k", ["b"])
    assert as_dict(merged) == model(log, True)
