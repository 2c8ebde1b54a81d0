"""Exact substring deduplication across documents, using a distributed merge sort of suffixes.

Documents are hashed into *blocks* of a few megabytes, and the sorted suffixes are split into *partitions*.

1. Blocks exchange short hashes of their anchors (see `suffixes`). A suffix whose anchor occurs only
   once in the corpus cannot be a duplicate, so it is never shuffled.
2. Each block sorts and deduplicates its remaining suffixes, range-partitions them by sampled splitters
   and sends each partition a front-coded run.
3. Each partition merges its runs with a loser tree and detects repeats from the common prefix lengths.
4. The results are returned to the blocks, which remove the repeated spans from their texts.

Texts are shuffled once. Everything else is shuffled as packed arrays, one row per block and partition. For a
large corpus the sort has several levels: relays (see `messages`) merge runs and repartition them more finely.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from shortbook.llm.arrays import (
    batch_by_weight,
    group_indices_by_key,
    hash_rows,
    isin_sorted,
    pack_arrays,
    unpack_arrays,
)
from shortbook.llm.columns import text_or_empty
from shortbook.llm.messages import (
    FAN_OUT,
    MESSAGE_SCHEMA,
    Message,
    Routes,
    messages_to_table,
    group_by_address,
    resolve_requests,
    shuffle_messages,
    table_to_messages,
)
from shortbook.llm.string_merge import common_prefix_lengths, argsort_rows
from shortbook.llm.suffix_pools import (
    AnchorCountPool,
    RunMergePool,
    pack_run,
    parse_anchor_responses,
)
from shortbook.llm.suffixes import MAX_DOC_ID, Anchors, TextBlock, WindowParams
from shortbook.llm.twins import with_duplicate_index
from shortbook.operators.joins import get_shuffle_partitions
from shortbook.scratch import materialize

# Maximum number of splitters sent to the tasks, and the number of suffixes sampled per splitter.
MAX_SPLITTERS = 4096
SAMPLES_PER_SPLITTER = 32

# A block flushes its runs after buffering this many suffixes, so a very large document is sorted in batches.
_SUFFIX_BATCH_SIZE = 250_000

# Per-row overhead in a block, in addition to the text.
_ROW_BYTES = 16

_CLEANED_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
_OCCURRENCE_DTYPES = np.int64, np.uint8, np.uint8, np.int32


def _sort_and_deduplicate(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct entry, in sorted order, and each entry's position in that result."""
    order = argsort_rows(entries)
    is_first = common_prefix_lengths(entries[order]) < entries.shape[1]
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return order[is_first], inverse


@dataclass(frozen=True)
class _SuffixSort:
    """The per-block steps of the sort. Each range between two `splitters` is hashed into `spread` partitions."""

    windows: WindowParams
    splitters: np.ndarray
    spread: int
    fan_out: int

    @property
    def parts(self) -> int:
        return (len(self.splitters) + 1) * self.spread

    @property
    def routes(self) -> Routes:
        return Routes.reaching(self.parts, self.fan_out)

    def _open(self, docs: pa.Table) -> tuple[pa.ChunkedArray, TextBlock]:
        """Return a block's ids and texts in a deterministic order, regardless of input row order."""
        docs = docs.sort_by([("doc_id", "ascending"), ("data", "ascending")])
        return docs["doc_id"], TextBlock(docs["data"].to_pylist(), self.windows)

    def _tickets(self, block: TextBlock, anchors: Anchors) -> np.ndarray:
        """Return a key per anchor: the partition that counts it in the high 32 bits, more hash bits in the low 32."""
        return block.anchor_hashes(anchors) % np.uint64(self.parts << 32)

    def announce_anchors(self, key: tuple, docs: pa.Table) -> pa.Table:
        (_, block), block_id = self._open(docs), key[0].as_py()
        messages = []
        for batch in batch_by_weight(
            (self._tickets(block, anchors) for anchors in block.anchors()), len, 1 << 21
        ):
            anchor_keys, counts = np.unique(np.concatenate(batch), return_counts=True)
            for partition, indices in group_indices_by_key(
                self.routes.hop(block_id, anchor_keys >> np.uint64(32))
            ):
                messages.append(
                    Message(
                        partition,
                        block_id,
                        pack_arrays(anchor_keys[indices], counts[indices]),
                    )
                )
        return messages_to_table(messages)

    def _suffixes(
        self, block: TextBlock, responses: list[Message]
    ) -> Iterator[tuple[Anchors, np.ndarray]]:
        """Yield the suffixes that may be duplicates, with their target partitions.

        Suffixes with the same anchor must be co-located. A hot anchor would overload its partition, so each
        of its windows becomes a separate suffix, which only has to be co-located with identical windows.
        """
        shared_keys, hot_keys = parse_anchor_responses(
            [response.payload for response in responses]
        )
        for anchors in block.anchors():
            anchor_keys = self._tickets(block, anchors)
            is_hot = isin_sorted(anchor_keys, hot_keys)
            regular_anchors = anchors.take(
                isin_sorted(anchor_keys, shared_keys) & ~is_hot
            )
            prefixes = block.read(regular_anchors.position, self.windows.anchor)
            range_ids = np.searchsorted(
                self.splitters, prefixes.view(self.splitters.dtype).ravel()
            )
            yield regular_anchors, range_ids * self.spread + (
                hash_rows(prefixes) % np.uint64(self.spread)
            ).astype(np.int64)
            hot_windows = block.single_windows(anchors.take(is_hot))
            hashes = hash_rows(block.read(hot_windows.position, self.windows.length))
            yield hot_windows, (hashes % np.uint64(self.parts)).astype(np.int64)

    def sort_runs(self, docs: pa.Table, responses: pa.Table) -> pa.Table:
        """Emit a sorted run for each partition, plus note messages that record where the entries occur.

        Entries are numbered per block in the order they are sent. An occurrence that duplicates an entry
        with a smaller `doc_id` in the same batch needs no response, and gets the entry id -1.
        """
        if not responses.num_rows:
            return messages_to_table([])
        (ids, block), block_id = self._open(docs), docs["block"][0].as_py()
        doc_ids = pc.fill_null(ids, MAX_DOC_ID).to_numpy()
        messages, next_entry_id = [], 0
        candidates = (
            pair
            for pair in self._suffixes(block, table_to_messages(responses))
            if len(pair[1])
        )
        for batch in batch_by_weight(
            candidates, lambda pair: len(pair[1]), _SUFFIX_BATCH_SIZE
        ):
            *columns, partitions = map(
                np.concatenate,
                zip(*((*anchors, partitions) for anchors, partitions in batch)),
            )
            text_order = np.argsort(columns[0], kind="stable")
            anchors, partitions = (
                Anchors(*columns).take(text_order),
                partitions[text_order],
            )
            entries = block.entries(anchors)
            entry_doc_ids = doc_ids[block.document_at(anchors.position)]
            first_indices, inverse = _sort_and_deduplicate(entries)
            entry_ids = np.empty(len(first_indices), np.int32)
            for partition, run in group_indices_by_key(
                self.routes.hop(block_id, partitions[first_indices])
            ):
                payload = pack_run(
                    entries[first_indices[run]],
                    entry_doc_ids[first_indices[run]],
                    partitions[first_indices[run]],
                )
                messages.append(
                    Message(partition, block_id, payload, first=next_entry_id)
                )
                entry_ids[run] = np.arange(next_entry_id, next_entry_id + len(run))
                next_entry_id += len(run)
            lookup_ids = np.where(
                entry_doc_ids > entry_doc_ids[first_indices][inverse],
                np.int32(-1),
                entry_ids[inverse],
            )
            occurrences = pack_arrays(
                anchors.position,
                anchors.before.astype(np.uint8),
                anchors.after.astype(np.uint8),
                lookup_ids,
            )
            messages.append(
                Message(block_id % self.parts, block_id, occurrences, is_note=True)
            )
        return messages_to_table(messages)

    def cut(self, docs: pa.Table, messages: pa.Table) -> pa.Table:
        ids, block = self._open(docs)
        starts, ends = _collect_repeated_spans(table_to_messages(messages))
        doc_indices = block.document_at(starts)
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = (starts[1:] > ends[:-1]) | (
            doc_indices[1:] != doc_indices[:-1]
        )
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        doc_indices = doc_indices[is_span_start]

        span_offsets = np.searchsorted(doc_indices, np.arange(len(ids) + 1))
        spans = pa.StructArray.from_arrays(
            [starts - block.bounds[doc_indices], ends - block.bounds[doc_indices]],
            ["start", "end"],
        )
        gaps = zip(
            [block.bounds[0], *ends.tolist()], [*starts.tolist(), block.bounds[-1]]
        )
        cleaned_bytes = np.concatenate([block.data[start:end] for start, end in gaps])
        cleaned_offsets = (
            block.bounds
            - block.bounds[0]
            - np.append(0, np.cumsum(ends - starts))[span_offsets]
        )
        buffers = [
            None,
            pa.py_buffer(cleaned_offsets.astype(np.int32)),
            pa.py_buffer(cleaned_bytes),
        ]
        return pa.table(
            {
                "doc_id": ids,
                "n_bytes": np.diff(block.bounds),
                "removed": pa.ListArray.from_arrays(
                    span_offsets.astype(np.int32), spans
                ),
                "kept": pa.Array.from_buffers(pa.binary(), len(ids), buffers),
            }
        )


def _collect_repeated_spans(messages: list[Message]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted start offsets of a block's repeated spans and the running maximum of their end offsets."""
    if not messages:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    responses = sorted(
        (message for message in messages if not message.is_note),
        key=lambda response: response.first,
    )
    repeat_before, repeat_after = np.hstack(
        [unpack_arrays(response.payload, np.uint8, np.uint8) for response in responses]
    )
    occurrences = (
        unpack_arrays(message.payload, *_OCCURRENCE_DTYPES)
        for message in messages
        if message.is_note
    )
    position, before, after, entry_ids = map(np.concatenate, zip(*occurrences))
    starts = position - np.where(entry_ids < 0, before, repeat_before[entry_ids])
    ends = position + np.where(entry_ids < 0, after, repeat_after[entry_ids])
    starts, ends = starts[starts < ends], ends[starts < ends]
    order = np.argsort(starts, kind="stable")
    return starts[order], np.maximum.accumulate(ends[order])


def _sample_splitters(
    texts: DataFrame, total_bytes: int, num_ranges: int, width: int
) -> np.ndarray:
    """Return boundaries for `num_ranges` roughly equal suffix ranges, by sampling the corpus at a fixed stride."""
    sample_size = num_ranges * SAMPLES_PER_SPLITTER
    stride = lit(total_bytes // sample_size + 1).cast("long")
    first = pmod(xxhash64("doc_id", "twin"), stride) + 1
    last = F.length("data") - width + 1
    positions = texts.filter(first <= last).select(
        "data", explode(sequence(first, last, stride)).alias("position")
    )
    prefixes = positions.select(
        substring("data", col("position").cast("int"), width)
    ).distinct()
    sample = sorted(bytes(row[0]) for row in prefixes.limit(2 * sample_size).collect())
    return np.array(
        sample[SAMPLES_PER_SPLITTER::SAMPLES_PER_SPLITTER][:MAX_SPLITTERS], f"S{width}"
    )


def _choose_block_bytes(total_bytes: int) -> int:
    """Return a block size of 6 to 64 MB. The shuffle is all-to-all, so blocks grow until a run covers 40 kB of text."""
    return min(max(isqrt(total_bytes * 40_000), 6 << 20), 64 << 20)


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = 50,
    block_bytes: int | None = None,
    crowd: int = 10_000,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every substring of `length` bytes that also occurs in a document with a smaller `doc_id`.

    Returns one row per input row: `doc_id`, `n_bytes`, `removed` (the maximal removed spans, as byte
    offsets `start` and exclusive `end`) and `kept` (the remaining UTF-8 bytes; a removal may split a character).
    The result is exact: matches are found in the original input, may overlap and never cross documents.

    Null text is treated as empty. Repeats within a document, or between rows with the same `doc_id`, are kept.
    A null `doc_id` is treated as the largest. Empty input produces an empty result.

    The other parameters only affect performance. A task holds the texts or the suffixes of about
    `block_bytes` at a time, and sends runs to at most `fan_out` other tasks. To avoid skew, an anchor that occurs
    more than `crowd` times is spread over all tasks, as are the rows of a `doc_id` that would fill half a block.
    """
    if not 4 <= length <= 200:
        raise ValueError("length must be from 4 to 200 bytes")
    window_params = WindowParams(length)
    num_tasks = get_shuffle_partitions(docs)
    doc_id = col("doc_id").cast("long")
    texts = docs.select(
        doc_id,
        text_or_empty().cast("binary").alias("data"),
        xxhash64(doc_id).alias("key"),
    )
    size_aggs = F.sum(F.length("data").cast("long") + _ROW_BYTES).alias("bytes"), count(
        "*"
    ).alias("rows")
    sizes_by_id = materialize(texts.groupBy("key").agg(*size_aggs), "bytes-by-id")
    total_bytes = sizes_by_id.agg(F.sum("bytes")).first()[0] or 0
    num_blocks = (
        max(
            ceil(
                total_bytes
                / (block_bytes or _choose_block_bytes(total_bytes))
                / num_tasks
            ),
            1,
        )
        * num_tasks
    )
    texts = with_duplicate_index(
        texts,
        sizes_by_id.filter(
            (col("rows") > 1) & (col("bytes") > total_bytes / num_blocks / 2)
        ),
    )
    splitters = _sample_splitters(
        texts, total_bytes, min(num_blocks, MAX_SPLITTERS), window_params.anchor
    )
    sorter = _SuffixSort(
        window_params,
        splitters,
        spread=max(round(num_blocks / (len(splitters) + 1)), 1),
        fan_out=fan_out,
    )

    block_id = pmod(xxhash64("doc_id", "data", "twin"), lit(num_blocks)).cast("int")
    texts_by_block = shuffle_messages(
        texts.select("doc_id", "data", block_id.alias("block")), "block"
    )

    def cogroup_with_texts(messages: DataFrame):
        return (
            texts_by_block.toDF(*texts_by_block.columns)
            .groupBy("block")
            .cogroup(group_by_address(messages, "block"))
        )

    count_requests = texts_by_block.groupBy("block").applyInArrow(
        lambda key, rows: sorter.announce_anchors(key, rows), MESSAGE_SCHEMA
    )
    count_responses = resolve_requests(
        shuffle_messages(count_requests, "part"),
        sorter.routes,
        AnchorCountPool,
        lambda pool: pool.judge(crowd),
    )
    runs = cogroup_with_texts(count_responses).applyInArrow(
        lambda rows, responses: sorter.sort_runs(rows, responses), MESSAGE_SCHEMA
    )
    merge_responses = resolve_requests(
        shuffle_messages(runs, "part"),
        sorter.routes,
        lambda requests: RunMergePool(requests, window_params),
        RunMergePool.find_repeats,
    )
    return cogroup_with_texts(merge_responses).applyInArrow(
        lambda rows, responses: sorter.cut(rows, responses), _CLEANED_SCHEMA
    )
