"""End-to-end tests for the corpus pipeline. The password is a dummy test value."""

from collections import Counter

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from shortbook.llm.columns import bounded_sample
from shortbook.llm.piece_encoding import load_model
from shortbook.llm.queries import SENTENCEPIECE_MODEL_FILE, read_table
from shortbook.scratch import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_transforms_previous_stage_output(
    spark, medium_dir, documents, odd_rows
):
    labelled_df = read_table(spark, medium_dir, "documents").join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    clean_texts = [
        row.text
        for row in labelled_df.filter("toxic = 0 AND n_chars > 900")
        .orderBy("doc_id")
        .take(2)
    ]
    texts = {
        100: clean_texts[0],
        101: clean_texts[0].replace(" ", "\n"),
        102: clean_texts[1] + " password=made-up-1234",
    }
    texts[103] = "idiot moron " * 9
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()]
    docs_df = documents(
        [*rows, *((*row, None, None, None) for row in odd_rows)], SCHEMA
    )

    stage_outputs, input_dtypes = [], docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, medium_dir), name)
        stage_outputs.append(docs_df.collect())
    non_toxic, deduplicated, redacted, mixed, encoded = stage_outputs

    assert Counter(row.doc_id for row in non_toxic) == Counter(
        [100, 101, 102, *(doc_id for doc_id, _ in odd_rows)]
    )
    assert Counter(row.doc_id for row in non_toxic) - Counter(
        row.doc_id for row in deduplicated
    ) == Counter([1, 2, 3, 50, 101, 2**62])
    redacted_by_id = {row.doc_id: (row.text, row.n_chars) for row in redacted}
    assert redacted_by_id[102] == (
        clean_texts[1] + " password=[REDACTED]",
        len(clean_texts[1]) + 20,
    )
    assert (
        redacted_by_id[100] == (clean_texts[0], len(clean_texts[0]))
        and redacted_by_id[0] == (None, None)
        and len(redacted) == len(deduplicated)
    )
    assert set(mixed) <= set(redacted) and max(Counter(mixed).values()) == 2
    tokenizer = SentencePieceProcessor(model_proto=load_model(SENTENCEPIECE_MODEL_FILE))
    expected = Counter((row.doc_id, *tokenizer.encode(row.text or "")) for row in mixed)
    assert Counter((row.doc_id, *row.ids) for row in encoded) == expected


def test_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("partitions", [1, 7])
def test_bounded_sample_respects_row_limit(spark, partitions):
    assert (
        bounded_sample(spark.range(5000, numPartitions=partitions), 100, "id").count()
        == 100
    )
    assert (
        bounded_sample(
            spark.range(5000).select((col("id") % 3).alias("id")), 100, "id"
        ).count()
        <= 100
    )
