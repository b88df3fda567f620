"""Tests for the command-line interface."""

import pytest

from chaincrew import cli
from tests.builders import teams
from tests.support import tuples


@pytest.mark.parametrize(
    "arguments",
    [
        "no_such_job --data-dir in",
        "game_info --data-dir in",
        "game_info --data-dir in --output-dir out --seasons 2022-2014",
        "play_features --data-dir in --penalty 1",
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments.split())
