"""Five-stage pipeline that converts raw documents into the token ids of a training mix.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input schema. Null text is treated as empty and stays null,
extra columns are passed through regardless of their names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, sha2, size

from shortbook.llm import (
    mixing,
    piece_encoding,
    queries,
    secret_scan,
    simhash_dedup,
    toxicity,
)
from shortbook.scratch import IterationScratchSpace, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with toxic text, regardless of id, using a lexicon learned from the labels in `sf_dir`."""
    return toxicity.drop_toxic(docs, queries.learn_corpus_lexicon(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the smallest id per group. Rows with a null id are all kept."""
    return simhash_dedup.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in every row and adjust `n_chars` by the change in text length. A null `n_chars` stays null."""
    model = secret_scan.train_randomness_model(secret_scan.build_labelled_samples(docs))
    text_length = coalesce(length("text"), lit(0))
    redacted = secret_scan.redact_secrets(
        docs.withColumn("n_chars", col("n_chars") - text_length), model
    )
    return redacted.withColumn("n_chars", col("n_chars") + text_length)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target weight. Repeated rows keep their id."""
    weights = mixing.assign_cyclic_weights(docs, queries.MIX_WEIGHTS)
    return mixing.mix_documents(docs, weights, queries.MIX_BUDGET, queries.MIX_EPOCHS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including repeats, returning `doc_id`, `ids`, the token count and the decoded text's hash."""
    encoded = piece_encoding.encode_pieces(
        docs,
        piece_encoding.load_model(queries.SENTENCEPIECE_MODEL_FILE),
        with_decoded=True,
    )
    n_tokens = size("ids").cast("long")
    digest = sha2("decoded", 256)
    return encoded.select(
        "doc_id", "ids", n_tokens.alias("n_tokens"), digest.alias("decoded_sha256")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each output is written as Parquet and freed once the next is written."""
    docs = queries.read_table(spark, sf_dir, "documents")
    scratch_space = IterationScratchSpace(spark)
    for name, stage in STAGES:
        with scratch_space.step():
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
