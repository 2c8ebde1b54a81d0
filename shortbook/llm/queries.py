"""Predefined corpus queries with production settings. Each takes a SparkSession and a directory of Parquet tables.

Each query applies one operator to a full table and returns digests of its output, which are small enough
to store and compare across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from shortbook.llm import mixing, secret_scan, toxicity
from shortbook.llm.columns import text_or_empty
from shortbook.llm.embedding_dedup import group_similar_embeddings
from shortbook.llm.language_id import identify_languages, train_ngram_model
from shortbook.llm.piece_encoding import encode_pieces, load_model
from shortbook.llm.sharding import write_shards
from shortbook.llm.simhash_dedup import group_by_simhash
from shortbook.llm.suffix_dedup import remove_repeated_substrings
from shortbook.scratch import new_scratch_path

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
NUM_SHARDS = 40
MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_EPOCHS = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate matching the third of the documents whose labels are held out for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def learn_corpus_lexicon(spark: SparkSession, data_dir: str) -> toxicity.Lexicon:
    """Learn a toxicity lexicon from the training labels, seeded with the common insults."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.learn_lexicon(
        read_table(spark, data_dir, "documents"),
        train_labels,
        presumed=toxicity.COMMON_INSULTS,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ bytes seen in earlier documents; return removal counts and a digest of the remaining text."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), length=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.9, its group, and whether it is the group's representative."""
    return group_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page using an n-gram model trained on the labelled documents."""
    model = train_ngram_model(read_table(spark, data_dir, "documents"))
    return identify_languages(read_table(spark, data_dir, "pages"), model)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per pattern, a digest of those spans, and the spans of all secrets.

    Spans cover the full match, so an assignment's span starts at the variable name.
    """
    docs = read_table(spark, data_dir, "documents")
    model = secret_scan.train_randomness_model(secret_scan.build_labelled_samples(docs))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def to_sortable_label(span: Column) -> Column:
        label = concat_ws(":", span.kind, span.match_start, span.end).alias("label")
        return struct(
            span.match_start,
            array_position(lit(list(secret_scan.SECRET_KINDS)), span.kind),
            label,
        )

    def format_spans(spans: Column) -> Column:
        return array_join(sort_array(transform(spans, to_sortable_label))["label"], ",")

    return secret_scan.scan_secrets(docs, model).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 40 shards of nearly equal byte size and return a manifest of the written rows."""
    sharded_docs = write_shards(
        read_table(spark, data_dir, "documents"),
        new_scratch_path(spark, "shards"),
        NUM_SHARDS,
    )
    return sharded_docs.select(
        "doc_id",
        "size",
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its group at a maximum Hamming distance of four."""
    groups = group_by_simhash(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its token ids and decoded text."""
    return encode_pieces(
        read_table(spark, data_dir, "documents"),
        load_model(SENTENCEPIECE_MODEL_FILE),
        with_decoded=True,
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, its prediction, and whether its label was held out from training."""
    scored_docs = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), learn_corpus_lexicon(spark, data_dir)
    )
    predicted = (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    return scored_docs.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix with a 150% budget, source weights 3, 1, 2 and up to two epochs."""
    sizes = mixing.measure_documents(read_table(spark, data_dir, "documents"))
    plan = mixing.plan_mix(
        sizes,
        mixing.assign_cyclic_weights(sizes, MIX_WEIGHTS),
        [MIX_BUDGET],
        MIX_EPOCHS,
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixing.with_copy_counts(sizes, plan).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )
