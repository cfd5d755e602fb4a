"""Distributed exact percentiles agree with numpy's linear interpolation on random groups built here."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.operators.audit_reports import exact_percentiles

groups = st.dictionaries(st.sampled_from(["a", "b", "c"]),
                         st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=1, max_size=30), min_size=1)


@settings(max_examples=8, deadline=None)
@given(groups)
def test_exact_percentiles_match_numpy(spark, data):
    rows = [(g, v) for g, vs in data.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, x double").repartition(3)
    got = {r.g: (r.p50, r.p95) for r in exact_percentiles(df, ["g"], "x", {"p50": 0.5, "p95": 0.95}).collect()}
    for g, vs in data.items():
        want = np.percentile(vs, [50, 95], method="linear")
        assert np.allclose(got[g], want, rtol=1e-9, atol=1e-6)
