"""Tests for text normalisation, lexicon matching and training. The insults and their obfuscations are synthetic."""

import zlib
from collections import Counter

import pytest

from shortbook.llm.queries import read_table, toxicity_scores
from shortbook.llm.toxicity import (
    LENGTH_PRIOR,
    Lexicon,
    LexiconMatcher,
    drop_toxic,
    learn_lexicon,
    score_toxicity,
)
from tests.llm.conftest import random_text

LEXICON = Lexicon(
    {
        "idiot": 1,
        "loser": 1,
        "scum": 1,
        "trash": 0.5,
        "stupid*": 0.25,
        "stupidest": 2,
        "shut up": 4,
    }
)
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    "text",
    [
        "IDIOT",
        "1d10t",
        "іdіοt",
        "ｉｄｉｏｔ",
        "𝐢𝐝𝐢𝐨𝐭",
        "ïdi​ót",
        "id!ot",
        "idiot!!!",
        "1o$er",
        "$cum",
        "(l0s3r)",
    ],
)
def test_matches_obfuscated_terms(text):
    assert LexiconMatcher(LEXICON).density(text) == 1 / (1 + LENGTH_PRIOR)


@pytest.mark.parametrize(
    "text, weight",
    [
        ("idiot idiot", 2),
        ("closer idiotic", 0),
        ("stupidly stupid", 0.5),
        ("the stupidest", 2),
        ("shut,\n up", 4),
        ("a Trash can", 0),
        ("trash trash can trash", 1),
        ("pond scum scum", 1),
    ],
)
def test_words_stems_phrases_and_exceptions(text, weight):
    assert LexiconMatcher(LEXICON).density(text) == pytest.approx(
        weight / (len(text.split()) + LENGTH_PRIOR)
    )


def test_edge_case_rows(documents, odd_rows):
    long_text = random_text(0, 5000)
    docs_df = documents(
        [
            *odd_rows,
            (20, "you 1diot"),
            (21, long_text + " idiot"),
            (22, long_text + " idiot" * 99),
        ]
    )
    scores = {
        row.doc_id: row.score for row in score_toxicity(docs_df, LEXICON).collect()
    }
    assert (
        0 < scores[21] < 0.7 < min(scores[20], scores[22]) and max(scores.values()) <= 1
    )
    assert not any(scores[doc_id] for doc_id, _ in odd_rows)
    expected = Counter(row for row in docs_df.collect() if row.doc_id not in (20, 22))
    assert Counter(drop_toxic(docs_df, LEXICON).collect()) == expected


def test_invalid_utf8_bytes_are_word_boundaries(documents):
    # The text is deliberately invalid UTF-8.
    docs_df = documents([(1, b"\xffidiot\xc3")], "doc_id long, text binary")
    assert score_toxicity(docs_df, LEXICON).first().score > 0.7


def test_duplicate_toxic_documents_do_not_add_benign_words_to_lexicon(documents):
    rows = [
        (doc_id, random_text(doc_id, 40) + " grumbo" * 3 * (doc_id % 10 == 0))
        for doc_id in range(200)
    ]
    rows += [(doc_id, rows[0][1] + " bystander") for doc_id in range(1000, 1500, 10)]
    labels = [
        *((doc_id, int(doc_id % 10 == 0)) for doc_id, _ in rows),
        (None, 1),
        (3, None),
        (0, 1),
    ]
    lexicon = learn_lexicon(documents(rows), documents(labels, LABELS_SCHEMA))
    assert lexicon.weights.keys() == {"grumbo", "grum*", "grumb*", "grumbo*"}


def test_keeps_seed_terms_unless_contradicted_by_labels(documents):
    docs_df = documents(
        [(1, "take out the trash"), (2, "what a l0ser"), (3, "good morning")]
    )
    labels_df = documents([(1, 0), (2, 1), (3, 0)], LABELS_SCHEMA)
    matcher = LexiconMatcher(
        learn_lexicon(docs_df, labels_df, presumed=["trash", "loser", "idiot*"])
    )
    assert (
        matcher.density("trash")
        == 0
        < matcher.density("loser")
        == matcher.density("idiots")
    )


def test_seed_terms_apply_without_labels(documents):
    docs_df = documents([(1, "you idiot"), (2, "good morning")])
    lexicon = learn_lexicon(docs_df, documents([], LABELS_SCHEMA), presumed=["idiot"])
    assert [row.doc_id for row in drop_toxic(docs_df, lexicon).collect()] == [2]


@pytest.mark.parametrize(
    "rows, labels",
    [([], []), ([(1, "all bad")], [(1, 1)]), ([(1, None), (2, "")], [(1, 1), (2, 0)])],
)
def test_degenerate_training_data_yields_zero_scores(documents, rows, labels):
    lexicon = learn_lexicon(
        documents(rows), documents(labels, LABELS_SCHEMA), exceptions=()
    )
    assert [
        row.score for row in score_toxicity(documents(rows), lexicon).collect()
    ] == [0.0] * len(rows)


def test_query_recall_and_false_positive_rate_on_held_out_set(spark, medium_dir):
    scores = (
        toxicity_scores(spark, medium_dir)
        .join(read_table(spark, medium_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scores
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in scores if row.held_out
    )
    assert (
        confusion_matrix[1, 1] >= 2 * confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
    )
