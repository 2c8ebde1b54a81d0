"""Messages that exchange packed arrays between document blocks and the partitions of a corpus-wide table.

One row per suffix or word would cost many times the size of its payload. Instead, a block batches
all its items for a partition into one request row and receives one response row.

That alone would produce one row per block and partition. With many partitions, requests are therefore routed
through *relays*, which merge the requests of many senders, deduplicate the items and forward them. This limits
each task's fan-in and fan-out to a few thousand, regardless of corpus size or key skew.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from shortbook.llm.arrays import group_indices_by_key
from shortbook.operators.joins import get_shuffle_partitions

MESSAGE_SCHEMA = "part int, block int, payload binary, first long, is_note boolean"

# Maximum number of addresses a block or relay writes to. One level of relays reaches four million partitions.
FAN_OUT = 2048


class Message(NamedTuple):
    """A request, response or context message. `first` is a correlation id chosen by the block.

    Context messages (`is_note`) carry data the block needs alongside the responses, to avoid recomputing it.
    """

    part: int
    block: int
    payload: bytes
    first: int = 0
    is_note: bool = False


@dataclass(frozen=True)
class Routes:
    """Butterfly routing over addresses of `levels` digits in base `fan`. Each hop sets one digit to the destination's."""

    fan: int
    levels: int

    @classmethod
    def reaching(cls, num_partitions: int, fan_out: int) -> "Routes":
        """Create routes with at least `num_partitions` addresses, minimizing levels first and then fan-out."""
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2")
        levels = next(
            levels for levels in count(1) if fan_out**levels >= num_partitions
        )
        return cls(
            next(fan for fan in count(1) if fan**levels >= num_partitions), levels
        )

    @property
    def addresses(self) -> int:
        return self.fan**self.levels

    def hop(self, sender: int, destinations: np.ndarray, level: int = 0) -> np.ndarray:
        """Return the next-hop address for each of `destinations`. Blocks send at level 0."""
        address = sender % self.addresses
        stride = self.fan**level
        return (
            address
            + (
                destinations.astype(np.int64) // stride % self.fan
                - address // stride % self.fan
            )
            * stride
        )


class RequestPool(Protocol):
    """The deduplicated items of a group of requests, with each item's destination partition."""

    destinations: np.ndarray

    def request(self, indices: np.ndarray) -> bytes:
        """Build the request payload for the items at these ascending `indices`."""

    def pass_back(
        self, responses: list[bytes], positions: np.ndarray
    ) -> Iterable[Message]:
        """Respond to the pooled requests. `positions` gives each item's index in the concatenated `responses`."""


def messages_to_table(messages: Iterable[Message]) -> pa.Table:
    types = pa.int32(), pa.int32(), pa.binary(), pa.int64(), pa.bool_()
    return pa.Table.from_pylist(
        [message._asdict() for message in messages],
        pa.schema(zip(Message._fields, types)),
    )


def table_to_messages(table: pa.Table) -> list[Message]:
    return [Message(**row) for row in table.to_pylist()]


def shuffle_messages(messages: DataFrame, address_col: str) -> DataFrame:
    """Shuffle by `part` or `block`, assigning keys to tasks round-robin because hashing so few would cause skew."""
    return messages.repartitionById(get_shuffle_partitions(messages), address_col)


def group_by_address(messages: DataFrame, address_col: str) -> GroupedData:
    return shuffle_messages(messages, address_col).groupBy(address_col)


def resolve_requests(
    delivered: DataFrame,
    routes: Routes,
    create_pool: Callable[[list[Message]], RequestPool],
    respond: Callable[[RequestPool], Iterable[Message]],
    level: int = 1,
) -> DataFrame:
    """Return the responses to messages that have been shuffled by `part` after `level` hops.

    Context messages are returned with the responses, except those addressed beyond the routes' range, which stay put.
    A relay pools its requests once to forward them and again, from the same shuffle, to return the responses.
    It sorts them first, so that item order is deterministic even when a task is retried.
    """

    def parse_messages(
        key: tuple, received: pa.Table
    ) -> tuple[RequestPool | None, list[Message]]:
        messages = (
            sorted(table_to_messages(received))
            if key[0].as_py() < routes.addresses
            else []
        )
        requests = [message for message in messages if not message.is_note]
        return create_pool(requests) if requests else None, [
            message for message in messages if message.is_note
        ]

    def handle_requests(key: tuple, received: pa.Table) -> pa.Table:
        pool, context_messages = parse_messages(key, received)
        return messages_to_table(
            [*respond(pool), *context_messages] if pool else context_messages
        )

    def forward_requests(key: tuple, received: pa.Table) -> pa.Table:
        (pool, _), relay = parse_messages(key, received), key[0].as_py()
        by_next_hop = (
            group_indices_by_key(routes.hop(relay, pool.destinations, level))
            if pool
            else ()
        )
        return messages_to_table(
            Message(partition, relay, pool.request(indices))
            for partition, indices in by_next_hop
        )

    def return_responses(
        key: tuple, received: pa.Table, responses: pa.Table
    ) -> pa.Table:
        pool, context_messages = parse_messages(key, received)
        if not responses.num_rows:
            return messages_to_table(context_messages)
        request_order = np.argsort(
            routes.hop(key[0].as_py(), pool.destinations, level), kind="stable"
        )
        return messages_to_table(
            [
                *pool.pass_back(
                    responses.sort_by("part")["payload"].to_pylist(),
                    np.argsort(request_order),
                ),
                *context_messages,
            ]
        )

    if level == routes.levels:
        return delivered.groupBy("part").applyInArrow(handle_requests, MESSAGE_SCHEMA)
    forwarded = shuffle_messages(
        delivered.groupBy("part").applyInArrow(forward_requests, MESSAGE_SCHEMA), "part"
    )
    grouped_responses = group_by_address(
        resolve_requests(forwarded, routes, create_pool, respond, level + 1), "block"
    )
    return (
        delivered.toDF(*delivered.columns)
        .groupBy("part")
        .cogroup(grouped_responses)
        .applyInArrow(return_responses, MESSAGE_SCHEMA)
    )
