"""Tests that chunked encoding matches the sentencepiece library's output on whole texts."""

import hashlib
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from shortbook.llm.messages import FAN_OUT
from shortbook.llm.piece_encoding import decode_pieces, encode_pieces, load_model
from shortbook.llm.queries import SENTENCEPIECE_MODEL_FILE, piece_round_trip, read_table
from tests.llm.conftest import get_query_plan


@pytest.fixture(scope="module")
def model():
    return load_model(SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


@pytest.mark.parametrize(
    "block_bytes, fan_out", [(2000, FAN_OUT), (1 << 20, FAN_OUT), (2000, 6), (2000, 4)]
)
def test_edge_case_rows_and_whitespace_variants(
    documents, odd_rows, model, library, block_bytes, fan_out
):
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        " " * 17,
        "▁",
        "\n",
        "\r",
        "\t",
        "\u0085",
        "the",
        "Wort",
        "7",
        ".",
        "😀",
        "𒀱",
        "\x00",
        "<s>",
        "�",
    ]
    rows = [
        *odd_rows,
        *((100 + i, "".join(rng.choices(fragments, k=i % 12))) for i in range(600)),
    ]
    encoded_df = encode_pieces(documents(rows), model, block_bytes, fan_out=fan_out)
    encoded_df = encoded_df.withColumn("text", decode_pieces("ids", model))
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    actual = Counter(
        (doc_id, tuple(ids), text) for doc_id, ids, text in encoded_df.collect()
    )
    assert actual == Counter(
        (doc_id, tuple(ids), library.decode(ids)) for doc_id, ids in expected
    )


def test_empty_texts_and_empty_input(documents, model):
    assert sorted(encode_pieces(documents([(1, ""), (2, None)]), model).collect()) == [
        (1, []),
        (2, []),
    ]
    assert encode_pieces(documents([]), model).collect() == []


def test_multi_level_routing_reuses_shuffles_without_rescanning_input(
    spark, small_dir, model, capsys
):
    encoded_df = encode_pieces(
        read_table(spark, small_dir, "documents"), model, fan_out=2
    )
    encoded_df.collect()
    assert (
        get_query_plan(encoded_df, capsys).split("Initial Plan")[0].count("FileScan")
        == 1
    )


def test_null_ids_decode_to_null(spark, model):
    ids_df = spark.createDataFrame([(None,), ([],)], "ids array<int>")
    assert [row[0] for row in ids_df.select(decode_pieces("ids", model)).collect()] == [
        None,
        "",
    ]


def test_rejects_model_with_pieces_spanning_word_boundaries(model, tmp_path):
    # Deliberately corrupt the model by moving the word boundary marker to the middle of one piece.
    (tmp_path / "crossing.model").write_bytes(
        model.replace("▁because".encode(), "be▁cause".encode())
    )
    with pytest.raises(ValueError, match="word by word"):
        load_model("crossing.model", str(tmp_path))


def test_query_matches_reference_and_scans_input_once(
    spark, small_dir, sample_texts, library, capsys
):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = [(doc_id, library.encode(text)) for doc_id, text in sample_texts]
    expected = [
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(library.decode(ids)),
        )
        for doc_id, ids in encoded
    ]
    result_df = piece_round_trip(spark, small_dir)
    assert sorted(result_df.collect()) == sorted(expected)
    assert (
        get_query_plan(result_df, capsys).split("Initial Plan")[0].count("FileScan")
        == 1
    )
