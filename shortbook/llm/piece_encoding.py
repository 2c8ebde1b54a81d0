"""SentencePiece encoding with corpus-wide chunk deduplication, and decoding.

If word markers only appear at the start of pieces, no merge crosses a word boundary. A text can then be
split into *chunks*, each a word with its leading markers, and encoded by concatenating their token ids.

1. Dictionary-encode each block of documents into its distinct chunks and a code for each position.
2. Hash-partition the dictionaries by chunk and tokenize each distinct chunk in the corpus once.
   However frequent a word is, its partition receives it once per block, or in a large corpus
   once per relay (see `messages`).
3. Return the token ids to the blocks and look them up by the code at each position.
"""

import os
import re
import zlib
from collections.abc import Iterator
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length, split
from sentencepiece import SentencePieceProcessor

from shortbook.llm.arrays import (
    batch_by_weight,
    group_indices_by_key,
    pack_arrays,
    unpack_arrays,
)
from shortbook.llm.columns import total_text_bytes, text_or_empty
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
from shortbook.operators.joins import get_shuffle_partitions

# Matches the first marker of a run, unless it begins or ends the text. The model prepends it to each chunk again.
CHUNK_BOUNDARY_PATTERN = r"[ ▁](?<=[^ ▁][ ▁])(?=[\s\S])"

_CHUNK_BATCH_SIZE = 20_000
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def load_model(name: str, model_dir: str | None = None) -> bytes:
    """Read the model file `name` from `model_dir`, defaulting to $TOKENIZER_DIR. Tasks get the bytes, not the path.

    Raises ValueError if encoding chunk by chunk would differ from encoding the whole text.
    """
    model = Path(model_dir or os.environ["TOKENIZER_DIR"], name).read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    cross_word_pieces = [
        piece
        for piece in map(processor.id_to_piece, range(len(processor)))
        if "▁" in piece.lstrip("▁")
    ]
    sample_text = " one two  three\n four "
    chunked_ids = [
        token_id
        for chunk in re.split(CHUNK_BOUNDARY_PATTERN, sample_text)
        for token_id in processor.encode(chunk)
    ]
    if cross_word_pieces or chunked_ids != processor.encode(sample_text):
        raise ValueError(f"{name} cannot be applied word by word")
    return model


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(lengths)).astype(np.int32)


def _pack_strings(strings: pa.Array) -> bytes:
    lengths = pc.binary_length(strings).to_numpy()
    return pack_arrays(
        lengths, np.frombuffer(strings.buffers()[2], np.uint8)[: lengths.sum()]
    )


def _unpack_strings(payload: bytes) -> pa.Array:
    lengths, data = unpack_arrays(payload, np.int32, np.uint8)
    return pa.StringArray.from_buffers(
        len(lengths), pa.py_buffer(_lengths_to_offsets(lengths)), pa.py_buffer(data)
    )


def _unpack_ids(payload: bytes) -> pa.Array:
    lengths, ids = unpack_arrays(payload, np.int32, np.int32)
    return pa.ListArray.from_arrays(_lengths_to_offsets(lengths), ids)


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows into tables of about `block_bytes` of text, regardless of input batch size."""
    slices = (
        batch.slice(rows[0], len(rows))
        for batch in batches
        for _, rows in group_indices_by_key(
            np.cumsum(batch["size"].to_numpy()) // (block_bytes // 8 + 1)
        )
    )
    return map(
        pa.Table.from_batches,
        batch_by_weight(slices, lambda rows: pc.sum(rows["size"]).as_py(), block_bytes),
    )


def _hash_partition_chunks(chunks: pa.Array, num_partitions: int) -> np.ndarray:
    return (
        np.fromiter(
            map(zlib.crc32, chunks.cast(pa.binary()).to_numpy(zero_copy_only=False)),
            np.int64,
        )
        % num_partitions
    )


def _build_chunk_requests(
    docs: pa.Table, routes: Routes, task_id: int, block_index: int
) -> Iterator[Message]:
    """Yield one request per shard of a block's dictionary, and a context message with the codes for its reply address.

    Reply addresses lie beyond the partition addresses. They are consecutive across tasks for a given
    `block_index`, which balances the load, and `first` distinguishes the rare blocks whose addresses collide.

    A code is the chunk's index within its shard times the number of shards, plus the shard index.
    Frequent chunks come first, so that most codes are small and compress well.
    """
    reply_address = routes.addresses + (task_id + block_index * 1_000_003) % (1 << 30)
    correlation_id = task_id << 32 | block_index
    dict_encoded = pc.list_flatten(docs["chunks"]).dictionary_encode().combine_chunks()
    chunks = dict_encoded.dictionary
    chunk_indices = dict_encoded.indices.to_numpy()
    chunk_counts = pa.table({"count": np.bincount(chunk_indices), "chunk": chunks})
    order = pc.sort_indices(
        chunk_counts, [("count", "descending"), ("chunk", "ascending")]
    ).to_numpy()
    codes = np.empty(len(chunks), np.int64)
    for partition, ranks in group_indices_by_key(
        routes.hop(
            reply_address, _hash_partition_chunks(chunks, routes.addresses)[order]
        )
    ):
        codes[order[ranks]] = (
            np.arange(len(ranks)) * routes.fan + partition % routes.fan
        )
        yield Message(
            partition,
            reply_address,
            _pack_strings(chunks.take(order[ranks])),
            correlation_id,
        )
    doc_ids = docs["doc_id"]
    lengths = pc.list_value_length(docs["chunks"])
    context = pack_arrays(
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_null().to_numpy(),
        lengths.to_numpy(),
        codes[chunk_indices],
    )
    yield Message(reply_address, reply_address, context, correlation_id, is_note=True)


class _ChunkPool:
    """The deduplicated chunks requested from a partition or relay."""

    def __init__(self, requests: list[Message], num_partitions: int):
        self._requests = requests
        self._parts = num_partitions
        self._asked = pa.chunked_array(
            [_unpack_strings(request.payload) for request in requests]
        ).dictionary_encode()
        self._distinct = self._asked.chunks[-1].dictionary

    @property
    def destinations(self) -> np.ndarray:
        return _hash_partition_chunks(self._distinct, self._parts)

    def request(self, indices: np.ndarray) -> bytes:
        return _pack_strings(self._distinct.take(indices))

    def pass_back(
        self, responses: list[bytes], positions: np.ndarray
    ) -> Iterator[Message]:
        return self._answers(
            pa.concat_arrays([_unpack_ids(response) for response in responses]).take(
                positions
            )
        )

    def segment(self, model: bytes) -> Iterator[Message]:
        """Tokenize each distinct chunk once and respond to every request with the token ids of its chunks."""
        processor = SentencePieceProcessor(model_proto=model)
        starts = range(0, len(self._distinct), _CHUNK_BATCH_SIZE)
        batches = (
            self._distinct.slice(start, _CHUNK_BATCH_SIZE).to_pylist()
            for start in starts
        )
        encoded_batches = [
            pa.array(processor.encode(batch, num_threads=1), _TOKEN_IDS_TYPE)
            for batch in batches
        ]
        return self._answers(pa.concat_arrays(encoded_batches))

    def _answers(self, ids_by_chunk: pa.Array) -> Iterator[Message]:
        for request, dict_encoded in zip(
            self._requests, self._asked.chunks, strict=True
        ):
            ids = ids_by_chunk.take(dict_encoded.indices)
            yield request._replace(
                payload=pack_arrays(
                    ids.value_lengths().to_numpy(), ids.flatten().to_numpy()
                )
            )


def _decode(
    ids: pa.Array | pa.ChunkedArray, processor: SentencePieceProcessor
) -> pa.Array:
    texts = (
        (
            processor.decode(row.values.drop_null().to_numpy().tolist())
            if row.is_valid
            else None
        )
        for row in ids
    )
    return pa.array(texts, pa.string(), size=len(ids))


def _assemble_token_ids(
    context: Message, received: pa.Table, num_shards: int
) -> pa.RecordBatch:
    responses = table_to_messages(received.filter(pc.field("first") == context.first))
    doc_ids, is_null_id, lengths, codes = unpack_arrays(
        context.payload, np.int64, np.bool_, np.int32, np.int64
    )
    shards = [_unpack_ids(response.payload) for response in responses]
    shard_offsets = np.zeros(num_shards, np.int32)
    shard_offsets[[response.part % num_shards for response in responses]] = (
        _lengths_to_offsets([len(shard) for shard in shards])[:-1]
    )
    ids_by_position = pa.concat_arrays(shards).take(
        shard_offsets[codes % num_shards] + codes // num_shards
    )
    ids = pa.ListArray.from_arrays(
        ids_by_position.offsets.take(_lengths_to_offsets(lengths)),
        ids_by_position.values,
    )
    return pa.record_batch({"doc_id": pa.array(doc_ids, mask=is_null_id), "ids": ids})


def encode_pieces(
    docs: DataFrame,
    model: bytes,
    block_bytes: int = 12 << 20,
    with_decoded: bool = False,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return each row's `doc_id` and token `ids`, exactly as the model encodes the full text, without BOS or EOS.

    Null or empty text produces no tokens. Document ids, including nulls and duplicates, are passed through
    unchanged. Empty input returns no rows. Each task holds about `block_bytes` of text at a time
    and sends its chunks to at most `fan_out` other tasks.

    `with_decoded` adds a `decoded` column with the text decoded from the ids. Applying `decode_pieces` to
    the result is equivalent, but needs a second Python worker in every task.
    """
    num_tasks = get_shuffle_partitions(docs)
    routes = Routes.reaching(
        max(ceil(total_text_bytes(docs) / (4 * block_bytes) / num_tasks), 1)
        * num_tasks,
        fan_out,
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_index, block in enumerate(_iter_blocks(batches, block_bytes)):
            yield from messages_to_table(
                _build_chunk_requests(
                    block, routes, TaskContext.get().partitionId(), block_index
                )
            ).to_batches()

    def assemble_documents(requests: pa.Table, responses: pa.Table) -> pa.Table:
        context_messages = table_to_messages(requests.filter(pc.field("is_note")))
        blocks = [
            _assemble_token_ids(context, responses, routes.fan)
            for context in context_messages
        ]
        encoded = pa.Table.from_batches(
            blocks, pa.schema({"doc_id": pa.int64(), "ids": _TOKEN_IDS_TYPE})
        )
        if not with_decoded:
            return encoded
        return encoded.append_column(
            "decoded",
            _decode(encoded["ids"], SentencePieceProcessor(model_proto=model)),
        )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    size = octet_length("text").cast("long") + 16
    chunks = split("text", CHUNK_BOUNDARY_PATTERN)
    # Sort so that a retried task builds the same blocks.
    chunked = texts.sortWithinPartitions("doc_id", "text").select(
        "doc_id", size.alias("size"), chunks.alias("chunks")
    )
    requests = shuffle_messages(
        chunked.mapInArrow(build_requests, MESSAGE_SCHEMA), "part"
    )
    responses = resolve_requests(
        requests,
        routes,
        lambda messages: _ChunkPool(messages, routes.addresses),
        lambda pool: pool.segment(model),
    )
    # This reuses the shuffle output of `requests`, so the codes are stored only once.
    cogrouped = (
        requests.toDF(*requests.columns)
        .groupBy("part")
        .cogroup(group_by_address(responses, "block"))
    )
    return cogrouped.applyInArrow(
        assemble_documents,
        "doc_id long, ids array<int>" + (", decoded string" if with_decoded else ""),
    )


def decode_pieces(ids: Column | str, model: bytes) -> Column:
    """Decode an array of token ids to text. An empty array returns an empty string, and null returns null."""

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model)
        return (_decode(batch, processor) for batch in batches)

    return decode(ids)
