"""Document fingerprinting by consistent weighted sampling (weighted MinHash), using only built-in functions.

Implements Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010).
For each sample and term, r and c are drawn from Gamma(2, 1) and b from [0, 1), consistently across documents.
A term with weight S scores c / exp(r (t - b + 1)), where t = floor(ln S / r + b), and the lowest-scoring
term is selected. Two documents select the same term and t with probability sum(min S) / sum(max S),
their generalised Jaccard similarity. The score depends only on the term and t, so it identifies the sample.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    explode,
    expr,
    floor,
    get,
    length,
    lit,
    ln,
    lower,
    lpad,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from shortbook.llm.columns import WORD_PATTERN, text_or_empty

# Hex digits per sample. Different samples collide with probability 1 in 65,536.
HEX_DIGITS_PER_SAMPLE = 4

# The minimum score times the document's total weight is exponentially distributed, and exceeds this
# threshold with probability 1 in 500 million. Scores guaranteed to exceed it are not computed.
_PRUNING_THRESHOLD = 20.0


def _uniform_from_bits(bits: Column, offset: int) -> Column:
    """Convert 32 of the random `bits`, starting at `offset`, to a uniform value in (0, 1)."""
    return (shiftrightunsigned(bits, offset).bitwiseAND(2**32 - 1) + 0.5) * 2.0**-32


def _count_terms(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count lowercased words per document, returning the hash `term`, its frequency `weight` and the document `total`.

    Words are counted by sorting them within the row, which avoids shuffling one row per word. A text
    with no words has the empty string as its only term.
    """
    words = regexp_extract_all(
        lower(text_or_empty()), lit(rf"{WORD_PATTERN}|\A(?=[\x20\x09-\x0D]*+\z)"), 0
    )
    hashed = docs.select(
        *keys, sort_array(transform(words, lambda word: xxhash64(word))).alias("terms")
    )
    terms = col("terms")
    run_ends = F.filter(
        sequence(lit(0), size(terms) - 1),
        lambda i: ~terms[i].eqNullSafe(get(terms, i + 1)),
    )
    runs = hashed.withColumn("lasts", run_ends).select(
        "*", posexplode_outer("lasts").alias("run", "last")
    )
    weight = col("last") - coalesce(get("lasts", col("run") - 1), lit(-1))
    return runs.select(
        *keys,
        terms[col("last")].alias("term"),
        weight.alias("weight"),
        size(terms).alias("total"),
    )


def _min_sample_scores(
    terms: DataFrame, keys: Sequence[str], samples: int
) -> DataFrame:
    """Compute the minimum `score` for each document and `sample`.

    The sum of two exponential variates is Gamma(2, 1), and either one's fraction of the sum is uniform and
    independent of it. So three variates, e1 to e3, give c = e1 + e2, r = e3 + ln(c / e1) and b = e3 / r.
    The score is then e1 exp(-r t), which equals e1 for a weight of 1 and is never below e1 exp(-e3) / S.
    Since e1 is at least 1 - exp(-e1), most terms can be pruned without computing a logarithm.
    """
    term_samples = terms.withColumn(
        "sample", explode(sequence(lit(0), lit(samples - 1)))
    )
    bits = xxhash64("term", "sample")
    weight = col("weight")
    exp_minus_e1 = _uniform_from_bits(bits, 0)
    exp_minus_e2 = _uniform_from_bits(xxhash64(bits), 0)
    exp_minus_e3 = _uniform_from_bits(bits, 32)
    lower_bound_factor = when(weight == 1, 1.0).otherwise(exp_minus_e3)
    candidates = term_samples.filter(
        (1 - exp_minus_e1) * lower_bound_factor * col("total")
        <= _PRUNING_THRESHOLD * weight
    )

    e1 = col("e1")
    c = -ln(exp_minus_e1 * exp_minus_e2)
    exp_minus_r = col("exp_minus_r")
    t = floor(ln(exp_minus_e3 / weight) / ln(exp_minus_r))
    return (
        candidates.withColumn("e1", -ln(exp_minus_e1))
        .withColumn("exp_minus_r", when(weight > 1, exp_minus_e3 * e1 / c))
        .groupBy(*keys, "sample")
        .agg(
            F.min(when(weight > 1, e1 * F.pow(exp_minus_r, t)).otherwise(e1)).alias(
                "score"
            )
        )
    )


def compute_weighted_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = 64
) -> DataFrame:
    """Return each document's `keys` and `fingerprint`, a hex string encoding `samples` weighted MinHash values.

    Terms are the lowercased words of `text`, weighted by frequency. Null, empty and blank texts share one
    fingerprint. Rows with equal keys, including null keys, are merged using each term's maximum count,
    so duplicate rows have no effect. Empty input produces an empty result.

    Only the samples are shuffled, and no shuffle is needed if `docs` is partitioned by one of the keys.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    scores = _min_sample_scores(
        _count_terms(
            docs.select(*keys, "text").toDF(*key_aliases, "text"), key_aliases
        ),
        key_aliases,
        samples,
    )
    encoded = scores.withColumn(
        "code", shiftrightunsigned(xxhash64("score"), 64 - 4 * HEX_DIGITS_PER_SAMPLE)
    )
    codes_sql = ", ".join(
        f"max(if(sample = {sample}, code, 0))" for sample in range(samples)
    )
    hex_codes = transform(
        "codes", lambda code: lpad(F.hex(code), HEX_DIGITS_PER_SAMPLE, "0")
    )
    signatures = encoded.groupBy(*key_aliases).agg(
        expr(f"array({codes_sql})").alias("codes")
    )
    return signatures.select(*key_aliases, lower(array_join(hex_codes, ""))).toDF(
        *keys, "fingerprint"
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of matching samples in two fingerprints."""
    samples = [
        regexp_extract_all(fingerprint, lit("." * HEX_DIGITS_PER_SAMPLE), 0)
        for fingerprint in (left, right)
    ]
    matches = zip_with(*samples, lambda x, y: x == y)
    match_count = array_size(F.filter(matches, lambda is_match: is_match))
    return try_divide(match_count * HEX_DIGITS_PER_SAMPLE, length(left))
