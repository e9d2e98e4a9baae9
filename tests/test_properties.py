import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StringType

from airshed.functions import parse_number
from airshed.operators import splits as S

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
INFINITY = re.compile(r"[+-]?(inf|infinity)", re.IGNORECASE)


def expected(text):
    """The number rule in plain Python: strip white space, then a plain decimal or an infinity."""
    if text is None:
        return None
    t = text.strip(" \t\r\n")
    if DECIMAL.fullmatch(t):
        return float(t)
    if INFINITY.fullmatch(t):
        return -math.inf if t.startswith("-") else math.inf
    return None


pieces = st.sampled_from(["1", "0", "9", ".", "-", "+", "e", "E", " ", "\t", "inf", "nan", "NA", "d", "_", "x"])
texts = st.lists(pieces, min_size=0, max_size=7).map("".join)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=40))
def test_parse_number_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_number("s", StringType())).collect()]
    for v, g in zip(values, got):
        want = expected(v)
        assert (g is None and want is None) or g == want, (v, g, want)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(min_value=1, max_value=400), st.integers(min_value=0, max_value=7))
def test_holdout_is_a_partition(spark, n, parts):
    df = spark.range(n).withColumnRenamed("id", "row_index")
    if parts:
        df = df.repartition(parts)
    out = S.holdout_split(df).collect()
    assert sorted(r["row_index"] for r in out) == list(range(n))
    counts = {s: sum(r["split"] == s for r in out) for s in ("train", "validation", "test")}
    assert (counts["train"], counts["validation"], counts["test"]) == S.holdout_sizes(n)
