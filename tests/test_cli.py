"""Tests for the CLI, from warehouse setup to running queries."""

import pytest

from shortbook.cli import main
from shortbook.queries.catalog import all_queries


def test_list_command_prints_all_queries(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
