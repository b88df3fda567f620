"""Tests that job results are unchanged by repeated loss of shuffle output and cached blocks."""

import pytest

from chaincrew.catalog import get_jobs
from chaincrew.operators.sizing import TASK_LIMIT_SETTING
from tests.support import assert_rows_equal, losing_executor, settings, tuples


@pytest.mark.parametrize(
    "name", ["win_streaks", "margin_ratings", "stream_game_efficiency"]
)
def test_results_are_unchanged_after_executor_loss(spread_out, league_dir, name):
    expected = tuples(get_jobs()[name](spread_out, league_dir))
    with settings(spread_out, {TASK_LIMIT_SETTING: "5"}), losing_executor(spread_out):
        actual = tuples(get_jobs()[name](spread_out, league_dir))
    assert_rows_equal(actual, expected)
