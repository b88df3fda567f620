"""Tests for block linear solvers, refits on cumulative sums and cost-based work distribution."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.types import StructType
from chaincrew.operators.sizing import (
    TASK_LIMIT_SETTING,
    apply_by_group_cost,
    split_work_units,
)
from chaincrew.plans.standings.simulation import simulate_title_chances
from tests.support import assert_rows_equal, records, settings, tuples

FACTORS = ("offense", "defense", "location")


def _generate_linear_systems(seed, n_nodes, symmetric):
    """Generate three linear systems on a random graph whose first two nodes link to all others."""
    rng = np.random.default_rng(seed)
    pairs = [(hub, node) for hub in (0, 1) for node in range(hub + 1, n_nodes)]
    pairs += [
        (a, b) for a, b in rng.integers(n_nodes, size=(n_nodes, 2)).tolist() if a != b
    ]
    edges = [(a, b, float(rng.uniform(-1, 1)), int(rng.integers(3))) for a, b in pairs]
    edges += [(b, a, *rest) for a, b, *rest in edges] if symmetric else []
    matrices = np.zeros((3, n_nodes, n_nodes))
    for a, b, weight, first_system in edges:
        matrices[first_system:, a, b] += weight
    diagonal = np.abs(matrices).sum(axis=2) + 3
    rhs = rng.normal(size=(3, n_nodes))
    rhs[1] *= n_nodes > 5
    solution = [
        np.linalg.solve(matrices[i] + np.diag(diagonal[i]), rhs[i]) for i in range(3)
    ]
    return edges, diagonal.T.tolist(), rhs.T.tolist(), np.transpose(solution).tolist()


def test_work_units_are_split_in_proportion_to_group_cost():
    assert split_work_units([100], 60, 8) == [
        [range(60 * i // 8, 60 * (i + 1) // 8) for i in range(8)]
    ]
    assert [len(splits) for splits in split_work_units([60, 30, 5, 5], 100, 10)] == [
        6,
        3,
        1,
        1,
    ]
    assert split_work_units([100], 2, 8) == [[range(1), range(1, 2)]]


@pytest.mark.parametrize("n_small_groups", [0, 3, 100])
def test_expensive_group_is_split_across_tasks_and_each_unit_runs_once(
    spread_out, n_small_groups
):
    def process_in_task(group, units):
        metadata = {"part": group["part"][0].as_py(), "n": len(group)}
        metadata["task"] = TaskContext.get().partitionId()
        yield pa.Table.from_pylist([metadata | {"unit": unit} for unit in units])

    def process_distributed(oversized_df):
        counts_df = oversized_df.groupBy("part").count()
        return counts_df.selectExpr(
            "part", "count n", "explode(sequence(0, 39)) unit", "-1 task"
        )

    group_sizes = {-2: 6000, -1: 5000} | dict.fromkeys(range(n_small_groups), 1)
    df = spread_out.createDataFrame(
        pa.table({"part": list(Counter(group_sizes).elements())})
    )
    schema = StructType.fromDDL("part long, n long, unit int, task int")
    with settings(spread_out, {TASK_LIMIT_SETTING: "5000"}):
        actual = tuples(
            apply_by_group_cost(
                df, ["part"], 40, process_in_task, process_distributed, schema
            )
        )
    assert_rows_equal(
        [row[:3] for row in actual],
        [(*item, i) for item in group_sizes.items() for i in range(40)],
    )
    tasks_by_group = {
        group_id: {row[3] for row in actual if row[0] == group_id}
        for group_id in (-2, -1)
    }
    parallelism = spread_out.sparkContext.defaultParallelism
    assert tasks_by_group[-2] == {-1} and len(tasks_by_group[-1]) == min(
        parallelism, 40
    )


def test_title_chances_are_independent_of_work_distribution(spark):
    game_probs_df = spark.range(400).selectExpr(
        "id - 9 AS game_id",
        "2022 AS season",
        "if(id < 380, 'Big', 'Small') AS conference",
        "string(if(id % 3 = 0, 0, id % 11)) AS home_team",
        "string(11 + id % 7) AS away_team",
        "id % 4 > 0 AS is_open",
        "if(id % 4 > 0, 0.2D + id % 5 / 8, id % 3 / 2) AS home_share",
    )
    expected = tuples(simulate_title_chances(game_probs_df, trials=600))
    with settings(spark, {TASK_LIMIT_SETTING: "100"}):
        assert_rows_equal(
            tuples(simulate_title_chances(game_probs_df, trials=600)), expected
        )
    assert len(expected) == 18 and sum(0 < prob < 1 for *_, prob in expected) > 5
