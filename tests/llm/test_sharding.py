import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from spokehouse.llm.min_cost_flow import Arcs, solve_min_cost_flow
from spokehouse.llm.sharding import (
    ShardLayout,
    compute_even_capacities,
    reshard,
    write_shards,
)
from spokehouse.llm.transfers import plan_transfers
from tests.llm.made_up import EDGE_CASE_TEXTS, table


@pytest.mark.parametrize("seed", range(40))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    supplies = rng.multinomial(6, [0.25] * 4)
    costs = rng.integers(0, 6, (4, 3))
    capacities = rng.multinomial(6 + seed % 2, [1 / 3] * 3)
    unit_sources = np.repeat(range(4), supplies)
    assignments = (
        assignment
        for assignment in product(range(3), repeat=6)
        if (np.bincount(assignment, minlength=3) <= capacities).all()
    )
    arcs = Arcs(np.repeat(range(4), 3), np.tile(range(4, 7), 4), costs.ravel())
    flow = solve_min_cost_flow(np.append(supplies, -capacities), arcs).reshape(4, 3)
    assert (
        flow.min() >= 0
        and (flow.sum(axis=1) == supplies).all()
        and (flow.sum(axis=0) <= capacities).all()
    )
    assert (flow * costs).sum() == min(
        costs[unit_sources, assignment].sum() for assignment in assignments
    )


@pytest.mark.parametrize(("old", "new"), [(4, 3), (3, 3), (2, 4)])
def test_transfer_plan_matches_brute_force_optimum(old, new):
    rng = np.random.default_rng(old)
    assignments = np.array(list(product(range(new), repeat=6)))
    loads = (assignments[:, :, None] == np.arange(new)).sum(axis=1)
    for _ in range(200):
        sizes = rng.multinomial(6, [1 / old] * old)
        capacities = rng.multinomial(rng.integers(6, 9), [1 / new] * new)
        zone_costs = rng.integers(0, 9, (3, 3))
        zones = rng.integers(0, 3, 4)
        shard_costs = zone_costs[np.ix_(zones, zones)] * (1 - np.eye(4, dtype=int))
        blocks = plan_transfers(sizes, capacities, zone_costs, zones).to_pylist()
        placements = [
            (b["shard"], byte, b["target"])
            for b in blocks
            for byte in range(b["start"], b["end"])
        ]
        assert [placement[:2] for placement in placements] == [
            (i, byte) for i in range(old) for byte in range(sizes[i])
        ]
        source, _, target = np.array(placements).T
        assert (np.bincount(target, minlength=new) <= capacities).all()
        feasible = assignments[(loads <= capacities).all(axis=1)]
        assert (
            shard_costs[source, target].sum()
            == shard_costs[source, feasible].sum(axis=1).min()
        )


def test_plan_for_many_skewed_shards_has_few_blocks_and_moves_only_excess_bytes():
    sizes = np.random.default_rng(0).integers(0, 2 << 30, 20_000)
    sizes[7] = sizes.sum() // 2
    capacities = np.full(30_000, sizes.sum() // 30_000 + 1)
    source, target, start, end = (
        column.to_numpy() for column in plan_transfers(sizes, capacities).columns
    )
    assert len(source) <= len(sizes) + len(capacities)
    assert (np.bincount(target, end - start) <= capacities).all()
    assert (end - start)[source != target].sum() == np.maximum(
        sizes - capacities[0], 0
    ).sum()


@pytest.mark.parametrize(
    ("capacities", "costs", "complaint"),
    [
        ([2], None, "do not fit"),
        ([], None, "do not fit"),
        ([9, -1], None, "negative"),
        ([9], -1, "negative"),
    ],
)
def test_rejects_invalid_capacities_and_costs(capacities, costs, complaint):
    with pytest.raises(ValueError, match=complaint):
        plan_transfers([3], capacities, costs and np.full((1, 1), costs))


def contents(layout):
    shards = defaultdict(list)
    for row in sorted(layout.read().collect(), key=lambda row: row.slot):
        assert row.slot == len(shards[row.shard])
        assert row.size == len((row.document.text or "").encode()) + 8
        shards[row.shard].append(row)
    return shards


def count_documents(shards):
    return Counter(row.document for rows in shards.values() for row in rows)


def test_scale_out_moves_only_excess_bytes_and_reuses_unaffected_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("spokehouse.llm.sharding.MAX_ROWS_PER_FILE", 100)
    rng = random.Random(0)
    docs_df = table(spark, [(n, "é" * rng.randrange(100)) for n in range(1500)])
    old_layout = write_shards(
        docs_df, expr("if(doc_id < 100, 2, INT(doc_id < 500))"), f"{tmp_path}/a b"
    )
    capacities = compute_even_capacities(old_layout, 5)
    new_layout = reshard(
        ShardLayout(spark, old_layout.folder), capacities, f"{tmp_path}/new"
    )

    before = contents(old_layout)
    after = contents(new_layout)
    assert (
        count_documents(before) == count_documents(after) == Counter(docs_df.collect())
    )
    assert new_layout.sizes() == pytest.approx(capacities, abs=100)
    original_shard = {
        row.document.doc_id: row.shard for rows in before.values() for row in rows
    }
    moved_bytes = sum(
        row.size
        for rows in after.values()
        for row in rows
        if original_shard[row.document.doc_id] != row.shard
    )
    assert moved_bytes == pytest.approx(
        np.maximum(old_layout.sizes() - capacities[:3], 0).sum(), abs=200
    )
    within_capacity = (
        old_layout.manifest()
        .filter(f"bytes_before + bytes <= {capacities[-1]}")
        .collect()
    )
    assert len(within_capacity) >= 5 and set(within_capacity) <= set(
        new_layout.manifest().collect()
    )


def test_scale_in_minimizes_transfer_cost_and_preserves_edge_case_rows(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (-1, "long " * 100_000),
    ]
    docs_df = table(spark, rows)
    old_layout = write_shards(docs_df, col("doc_id") % 4, f"{tmp_path}/old")
    costs = np.array([[0, 9], [9, 0], [5, 1], [1, 5]])
    after = contents(reshard(old_layout, [10**7, 10**7], f"{tmp_path}/new", costs))
    assert count_documents(after) == Counter(docs_df.collect())
    assert {row.document.doc_id % 4 for row in after[1]} == {1, 2}
    assert sorted(after) == [0, 1]


def test_empty_input_returns_empty_layout(spark, tmp_path):
    old_layout = write_shards(table(spark, []), lit(0), f"{tmp_path}/old")
    assert (
        reshard(old_layout, compute_even_capacities(old_layout, 3), f"{tmp_path}/new")
        .read()
        .collect()
        == []
    )
