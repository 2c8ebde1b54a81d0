"""Tests for multi-level message routing."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shortbook.llm.messages import FAN_OUT, Routes


@given(st.integers(1, 300), st.integers(2, 20), st.integers(0, 2**30))
def test_delivers_all_items_within_fan_out_limit(num_partitions, fan_out, block_id):
    routes = Routes.reaching(num_partitions, fan_out)
    items_by_address = {block_id: np.arange(num_partitions)}
    for level in range(routes.levels):
        hops = [
            (routes.hop(sender, items, level), items)
            for sender, items in items_by_address.items()
        ]
        assert all(len(set(receivers)) <= fan_out for receivers, _ in hops)
        items_by_address = {
            int(address): items[receivers == address]
            for receivers, items in hops
            for address in set(receivers)
        }
    assert {address: items.tolist() for address, items in items_by_address.items()} == {
        partition: [partition] for partition in range(num_partitions)
    }


def test_uses_multiple_levels_only_when_partitions_exceed_fan_out():
    assert Routes.reaching(FAN_OUT, FAN_OUT) == Routes(FAN_OUT, 1)
    assert Routes.reaching(1_500_000, FAN_OUT) == Routes(1225, 2)


def test_rejects_fan_out_of_one():
    with pytest.raises(ValueError, match="fan_out"):
        Routes.reaching(5, 1)
