"""Bootstrap sampling matches MLlib and is vectorized."""

import json
import sys

import numpy as np
import pytest

from mendwood.operators.tree_draws import bootstrap_counts, take


@pytest.mark.parametrize(("seed", "partition"), [(207336481, 0), (-7, 3)])
def test_large_bootstrap_samples_match_jvm(spark, seed, partition):
    jvm, n_draws = spark.sparkContext._jvm, 1_000_000
    poisson = jvm.org.apache.commons.math3.distribution.PoissonDistribution(1.0)
    poisson.reseedRandomGenerator(seed + partition + 1)
    expected = json.loads(jvm.java.util.Arrays.toString(poisson.sample(n_draws)))
    assert np.array_equal(
        take(bootstrap_counts(seed, partition), n_draws, np.uint8), expected
    )


def test_large_bootstrap_sampling_is_vectorized():
    draws, n_draws, n_trace_events = bootstrap_counts(1, 0), 700_000, 0
    take(draws, 100_000, np.uint8)

    def count_trace_event(*_):
        nonlocal n_trace_events
        n_trace_events += 1
        return count_trace_event

    previous_tracer = sys.gettrace()
    sys.settrace(count_trace_event)
    try:
        take(draws, n_draws, np.uint8)
    finally:
        sys.settrace(previous_tracer)
    assert n_trace_events < n_draws / 5
