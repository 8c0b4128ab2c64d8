"""Test apportionment against reference implementations, and source mixes against their target sizes."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm.mixing import (
    allocate_capped_shares,
    mix_sources,
    plan_mix,
    apportion_sainte_lague,
)
from tests.llm.corpus import collect_sorted_tuples, create_documents_df

ALLOCATION_INPUTS = st.lists(
    st.tuples(st.integers(0, 30), st.integers(0, 40)), min_size=1, max_size=7
)
WEIGHTS = {"hot": 1, "small": 3, "Z": 2, None: 1, "blank": 2}
SETTINGS = {"budget_share": 1.5, "max_passes": 2, "shard_documents": 40}


@given(ALLOCATION_INPUTS, st.integers(0, 120))
@settings(deadline=None, max_examples=400)
def test_sainte_lague_allocates_by_highest_quotient(weights_and_caps, budget):
    expected = [0] * len(weights_and_caps)
    for _ in range(budget):
        quotients = [
            Fraction(weight * (allocated < cap), 2 * allocated + 1)
            for (weight, cap), allocated in zip(weights_and_caps, expected)
        ]
        expected[quotients.index(max(quotients))] += max(quotients) > 0
    weights, caps = np.array(weights_and_caps).T
    assert apportion_sainte_lague(weights, budget, caps).tolist() == expected


@given(ALLOCATION_INPUTS, st.integers(0, 200))
@settings(deadline=None)
def test_redistributes_excess_over_caps(weights_and_caps, budget):
    weights, caps = np.array(weights_and_caps, float).T
    shares = np.zeros(len(weights_and_caps))
    is_eligible = weights > 0
    while is_eligible.any() and budget - shares.sum() > 1e-9:
        shares = np.minimum(
            shares
            + is_eligible
            * weights
            * (budget - shares.sum())
            / weights[is_eligible].sum(),
            caps,
        )
        is_eligible &= shares < caps
    assert allocate_capped_shares(weights, budget, caps) == pytest.approx(shares)


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(0)
    sources = (
        ["hot"] * 400 + ["small"] * 3 + ["Z"] * 300 + [None] * 250 + ["unwanted"] * 20
    )
    rows = [
        (doc_id, "word\t" * rng.randrange(60), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (1000, None, "hot"),
        (1001, " ", "blank"),
        (1002, "w " * 3_000, "hot"),
        (None, "a b", "Z"),
    ]
    return create_documents_df(
        spark, rows + [(1003, "said twice", "small")] * 2, source=pa.string()
    )


def test_source_sizes_match_targets_within_tolerance(documents):
    plan = plan_mix(documents, WEIGHTS, **SETTINGS).collect()
    assert len(plan) == documents.count()
    assert all(
        0 <= row.taken <= 2 * row.size and row.size == len((row.row.text or "").split())
        for row in plan
    )
    targets = {row.row.source: row.target for row in plan}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in plan))
    for source, target in targets.items():
        source_rows = [row for row in plan if row.row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert target == pytest.approx(
            min(WEIGHTS.get(source, 0) * targets["hot"], 2 * source_rows[0].source_size)
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(target, rel=0.01)
        assert sum(row.taken != row.copies * row.size for row in source_rows) <= 2 * (
            len(source_rows) // 40 + 1
        )

    mixed_df = mix_sources(documents, WEIGHTS, **SETTINGS)
    assert Counter(map(tuple, mixed_df.collect())) == Counter(
        tuple(row.row) for row in plan for _ in range(row.copies)
    )
    assert mixed_df.columns == documents.columns


def test_sampling_depends_on_seed_but_not_partitioning(documents, as_if_large):
    def collect_sample(df, seed):
        return collect_sorted_tuples(
            plan_mix(df, WEIGHTS, seed=seed, **SETTINGS).select("doc_id", "taken")
        )

    assert (
        collect_sample(documents.repartition(5), 0)
        == collect_sample(documents, 0)
        != collect_sample(documents, 1)
    )


def test_handles_empty_input(spark):
    assert (
        mix_sources(
            create_documents_df(spark, [], source=pa.string()), WEIGHTS
        ).collect()
        == []
    )
