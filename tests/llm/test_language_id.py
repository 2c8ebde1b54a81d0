"""Tests for each language signal in isolation and for accuracy on unseen pages. All URLs are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import split

from shortbook.llm.language_id import identify_languages, train_ngram_model
from shortbook.llm.queries import page_languages, read_table

PAGES_SCHEMA = "page_id long, url string, html string"
LABELLED_SCHEMA = "doc_id long, text string, lang string"
TEXTS = {
    "de": "Der schnelle braune Fuchs springt über den faulen Hund, und die Kinder gehen nicht zur Schule. "
    * 5,
    "en": "The quick brown fox jumps over the lazy dog, and the children are not going to school today. "
    * 5,
    "fr": "Le renard brun et rapide saute par-dessus le chien paresseux, et les enfants vont à l'école. "
    * 5,
}


@pytest.fixture
def model(documents):
    rows = [
        (1, TEXTS["de"], "de-AT"),
        (2, TEXTS["en"], "EN"),
        (3, TEXTS["fr"], "fr"),
        (4, None, "fr"),
        (5, "x", None),
    ]
    return train_ngram_model(documents(rows, LABELLED_SCHEMA))


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(
    documents, model, as_if_large
):
    known_pages = [("http://a.site.com/", "de")] * 12 + [
        ("http://b.site.com/", "fr")
    ] * 5
    known_pages += [("http://x.shop.co.uk", "fr")] * 12
    known_pages += [(f"http://other{i}.com/", "en") for i in range(40)]
    cases = [
        ("HTTPS://user@A.site.com.:8080/page", "", "de"),
        ("http://new.site.com/", "<p>123</p>", "de"),
        ("http://b.site.com/", "", "fr"),
        ("http://y.shop.co.uk/", "", "fr"),
        ("http://unseen.co.uk/", "", "en"),
        ("http://unseen.fr/", "", "fr"),
        ("http://unseen.org/", "", "en"),
        ("http://unseen.org/", "<HTML dir=ltr lang='FR-ca'>", "fr"),
        (
            "http://unseen.org/",
            '<meta content="de" http-equiv="Content-Language">',
            "de",
        ),
        (
            "http://a.site.com/",
            f'<html lang="de"><script>{TEXTS["de"] * 9}</script><p>{TEXTS["fr"]}',
            "fr",
        ),
    ]
    pages = [
        *((url, html) for url, html, _ in cases),
        *((url, TEXTS[language]) for url, language in known_pages),
    ]
    actual = sorted(
        identify_languages(
            documents([(n, *page) for n, page in enumerate(pages)], PAGES_SCHEMA), model
        ).collect()
    )
    assert [row.language for row in actual] == [
        case[-1] for case in cases + known_pages
    ]
    assert (
        actual[0].host == "a.site.com"
        and actual[0].text_language is None
        and actual[0].confidence < 0.95
    )
    assert actual[9][3:] == (pytest.approx(1), "fr", "de", "de")


def test_edge_case_rows(documents, odd_rows, model):
    urls = [
        None,
        "",
        "not an address",
        "http://10.0.0.1/",
        "//[::1]:80/",
        "//" + "a." * 2000,
        "http://localhost",
    ]
    rows = [(doc_id, urls[i % 7], text) for i, (doc_id, text) in enumerate(odd_rows)]
    rows += [(60, None, "<script>" * 5000)] * 2 + [
        (61, None, '<html lang="xx">' + "<a " * 5000)
    ]
    actual = identify_languages(documents(rows, PAGES_SCHEMA), model).collect()
    assert Counter(row.page_id for row in actual) == Counter(row[0] for row in rows)
    assert all(row.language in TEXTS and 1 / 3 <= row.confidence <= 1 for row in actual)


def test_ties_resolve_to_first_language(documents, model):
    actual = identify_languages(
        documents([(1, None, None)], PAGES_SCHEMA), model
    ).first()
    assert actual == (1, None, "de", pytest.approx(1 / 3), None, None, "de")


def test_empty_input_and_empty_training_set(documents):
    empty_model = train_ngram_model(documents([], LABELLED_SCHEMA))
    assert identify_languages(documents([], PAGES_SCHEMA), empty_model).collect() == []
    assert (
        identify_languages(
            documents([(1, "http://a.de", "Hallo")], PAGES_SCHEMA), empty_model
        )
        .first()
        .language
        == "und"
    )


def test_query_predictions_match_language_in_url(spark, medium_dir):
    labels_df = read_table(spark, medium_dir, "pages").select(
        "page_id", split("url", "/")[3].alias("truth")
    )
    actual = page_languages(spark, medium_dir).join(labels_df, "page_id").collect()
    text_correct, combined_correct = (
        sum(row[column] == row.truth for row in actual)
        for column in ("text_language", "language")
    )
    assert (
        len(actual) == labels_df.count()
        and 0.95 * len(actual) <= text_correct <= combined_correct
    )
