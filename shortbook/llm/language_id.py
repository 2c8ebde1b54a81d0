"""Bayesian language identification for web pages, combining four kinds of evidence.

    posterior  ∝  P(text | language) · P(declared | language) · P(language | host)

The text likelihood comes from a byte n-gram model. The reliability of HTML language declarations is
estimated from the corpus. The host prior is the language distribution of the host's other pages, smoothed
hierarchically: host towards domain, domain towards top-level domain (TLD), and TLD towards the corpus and
the TLD's country language. Text dominates on long pages; the other evidence decides short and empty ones.
"""

import html
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_position,
    arrow_udf,
    btrim,
    coalesce,
    col,
    element_at,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    transform,
    when,
    zip_with,
)

from shortbook.llm.columns import (
    bounded_sample,
    double_array_literal,
    bind_once,
    text_or_empty,
)
from shortbook.operators.joins import counted_lookup, with_group_aggregates
from shortbook.scratch import materialize

UNDETERMINED_LANGUAGE = "und"

# Country-code TLDs with one dominant language.
TLD_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}

# Prior probabilities that a country-code TLD and a language declaration are correct.
SUFFIX_TRUST, DECLARATION_TRUST = 0.7, 0.9

MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 16
_CHUNK_BYTES = 1 << 16
_LETTERS_ONLY_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
)

_BOILERPLATE_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer|aside)(?=[\s>]).*?(?:</\1\s*>|\z)|<[/!?a-z][^<>]*+>"
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html(?:\s[^<>]*?)?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta(?=[^<>]*(?:content-language|og:locale))[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:\s]*)"
)

# The registrable domain: the last two labels, or three under a suffix such as co.uk.
_DOMAIN_PATTERN = (
    r"(?<![^.])[^.]+(?:\.(?:ac|co|com|edu|gov|net|org)(?=\.[a-z]{2}$))?(?:\.[^.]+)?$"
)


def _iter_ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all 1- to 4-byte n-grams in the lowercased words, one chunk at a time."""
    words = text.lower().encode().translate(_LETTERS_ONLY_TABLE).split()
    data = np.frombuffer(b" ".join([b"", *words, b""]) if words else b"", np.uint8)
    for start in range(0, len(data), _CHUNK_BYTES):
        chunk = data[start : start + _CHUNK_BYTES + _MAX_NGRAM_LENGTH - 1].astype(
            np.uint32
        )
        ngrams = [chunk]
        for length in range(1, _MAX_NGRAM_LENGTH):
            ngrams.append(ngrams[-1][:-1] << np.uint32(8) | chunk[length:])
        chunk_ngrams = np.concatenate([ngram[:_CHUNK_BYTES] for ngram in ngrams])
        yield chunk_ngrams * np.uint32(0x9E3779B1) >> np.uint32(32 - _BUCKET_BITS)


@dataclass(frozen=True)
class NgramLanguageModel:
    """Log-probabilities of hashed n-gram buckets, with one row for each of the sorted `languages`."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(self, text: str) -> np.ndarray:
        """Return log-likelihoods relative to the best language, divided by the number of n-grams covering each byte."""
        total = np.zeros(len(self.languages))
        for buckets in _iter_ngram_buckets(text):
            total += self.log_probabilities.take(buckets, axis=1).sum(
                axis=1, dtype=np.float64
            )
        return (total - total.max()) / sum(range(_MAX_NGRAM_LENGTH + 1))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for language, text in zip(batch["lang"].to_pylist(), batch["text"]):
            if language not in counts:
                counts[language] = np.zeros(1 << _BUCKET_BITS, np.int64)
            for buckets in _iter_ngram_buckets(text.as_py()):
                np.add.at(counts[language], buckets, 1)
    for language, bucket_counts in counts.items():
        nonzero = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero)),
                "bucket": nonzero,
                "grams": bucket_counts[nonzero],
            }
        )


def train_ngram_model(
    docs: DataFrame, max_examples: int = 20_000
) -> NgramLanguageModel:
    """Fit the n-gram model on at most `max_examples` documents with a `lang` label, such as `de` or `de-AT`.

    If no documents are labelled, the model's only language is `und`.
    """
    language = regexp_extract(lower(text_or_empty("lang")), "[a-z]+", 0)
    text = make_valid_utf8(text_or_empty())
    labelled = docs.select("doc_id", language.alias("lang"), text.alias("text")).where(
        "lang <> ''"
    )
    examples = bounded_sample(labelled, max_examples).drop("doc_id")
    languages = sorted(
        row[0] for row in examples.select("lang").distinct().collect()
    ) or [UNDETERMINED_LANGUAGE]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"the labels name {len(languages)} languages; at most {MAX_LANGUAGES} are supported"
        )
    partial_counts = examples.mapInArrow(
        _count_ngrams, "lang string, bucket long, grams long"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("grams").alias("grams"))
        .toArrow()
        .to_pandas()
    )
    counts = np.full((len(languages), 1 << _BUCKET_BITS), 0.5)
    counts[
        np.searchsorted(languages, totals["lang"].to_numpy(str)), totals["bucket"]
    ] += totals["grams"]
    return NgramLanguageModel(
        tuple(languages),
        np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32),
    )


def _normalize_weights(weights: Column) -> Column:
    def normalize(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, value: acc + value)
        return bind_once(
            total,
            lambda denominator: transform(values, lambda value: value / denominator),
        )

    return bind_once(weights, normalize)


def _extract_page_evidence(pages: DataFrame, model: NgramLanguageModel) -> DataFrame:
    """Extract per-page evidence. `belief` is the text-only posterior, or all zeros if the page has no words."""

    @arrow_udf("array<double>")
    def compute_likelihoods(texts: pa.Array) -> pa.Array:
        rows = [
            np.exp(model.log_likelihoods(html.unescape(text.as_py()))) for text in texts
        ]
        return pa.array(rows, pa.list_(pa.float64()))

    markup = text_or_empty("html")
    host = btrim(
        regexp_extract(lower(text_or_empty("url")), _HOST_PATTERN, 1), lit(".")
    )
    is_domain_name = host.rlike("[a-z]$")
    declared = coalesce(
        *(
            nullif(regexp_extract(markup, pattern, 1), lit(""))
            for pattern in _LANGUAGE_DECLARATION_PATTERNS
        )
    )
    evidence = pages.select(
        "page_id",
        nullif(host, lit("")).alias("host"),
        when(is_domain_name, regexp_extract(host, _DOMAIN_PATTERN, 0))
        .otherwise(host)
        .alias("domain"),
        when(is_domain_name, substring_index(host, ".", -1))
        .otherwise("")
        .alias("suffix"),
        lower(declared).alias("declared_language"),
        compute_likelihoods(regexp_replace(markup, _BOILERPLATE_PATTERN, " ")).alias(
            "likelihood"
        ),
    )
    is_uniform = array_min("likelihood") == 1
    belief = when(
        is_uniform, double_array_literal([0] * len(model.languages))
    ).otherwise(_normalize_weights(col("likelihood")))
    return materialize(evidence.withColumn("belief", belief), "language-evidence")


def _elementwise_sum(name: str, num_languages: int) -> Column:
    return expr(
        f"array({', '.join(f'sum({name}[{index}])' for index in range(num_languages))})"
    )


def _smoothed_distribution(
    total_col: str, excluded_col: str, prior: Column, prior_strength: float
) -> Column:
    """Normalize the counts in `total_col` minus `excluded_col`, adding `prior_strength` pseudo-counts from `prior`."""
    counts = zip_with(
        total_col,
        excluded_col,
        lambda total, excluded: greatest(total - excluded, lit(0.0)),
    )
    return _normalize_weights(
        zip_with(
            counts,
            prior,
            lambda count, probability: count + prior_strength * probability,
        )
    )


def _declaration_likelihoods(
    declaration_counts: np.ndarray, prior_strength: float
) -> np.ndarray:
    """Estimate P(declared | language): a uniform row for missing or unknown declarations, then one per declared language."""
    num_languages = declaration_counts.shape[1]
    prior = (
        DECLARATION_TRUST * np.eye(num_languages)
        + (1 - DECLARATION_TRUST) / num_languages
    )
    smoothed_counts = declaration_counts[1:] + prior_strength * prior
    return np.vstack(
        [np.ones(num_languages), smoothed_counts / smoothed_counts.sum(axis=0)]
    )


def _compute_host_priors(
    evidence: DataFrame,
    languages: tuple[str, ...],
    corpus_prior: np.ndarray,
    prior_strength: float,
    tld_languages: Mapping[str, str],
) -> DataFrame:
    """Compute each host's summed text posteriors (`in_host`) and its prior from the rest of the corpus.

    A host's contribution to its domain and TLD (`vote`) weighs less than `prior_strength` pages, whatever
    its size, so one host cannot outweigh the TLD's country language. It can dominate its domain, which
    has a single owner and is therefore smoothed towards the TLD at only half strength.
    """
    num_languages = len(languages)
    by_host = evidence.where(isnotnull("host")).groupBy("suffix", "domain", "host")
    hosts = by_host.agg(
        _elementwise_sum("belief", num_languages).alias("in_host"),
        F.count("*").alias("pages"),
    )
    vote = transform(
        "in_host",
        lambda count: count * prior_strength / (prior_strength + col("pages")),
    )
    hosts = materialize(hosts.withColumn("vote", vote), "hosts")
    with_domain_totals = materialize(
        with_group_aggregates(
            hosts, "domain", _elementwise_sum("vote", num_languages).alias("in_domain")
        ),
        "hosts",
    )
    with_tld_totals = with_group_aggregates(
        with_domain_totals,
        "suffix",
        _elementwise_sum("vote", num_languages).alias("in_suffix"),
    )

    base_prior = double_array_literal(corpus_prior)
    for index, language in enumerate(languages):
        if tlds := [
            tld
            for tld, tld_language in tld_languages.items()
            if tld_language == language
        ]:
            country_prior = (1 - SUFFIX_TRUST) * corpus_prior + SUFFIX_TRUST * np.eye(
                num_languages
            )[index]
            base_prior = when(
                col("suffix").isin(tlds), double_array_literal(country_prior)
            ).otherwise(base_prior)
    tld_prior = _smoothed_distribution(
        "in_suffix", "in_domain", base_prior, prior_strength
    )
    domain_prior = _smoothed_distribution(
        "in_domain", "vote", tld_prior, prior_strength / 2
    )
    host_priors = with_tld_totals.select(
        "host",
        "in_host",
        domain_prior.alias("by_domain"),
        col("pages").alias("row_count"),
    )
    return materialize(host_priors, "host-priors")


def identify_languages(
    pages: DataFrame,
    model: NgramLanguageModel,
    prior_strength: float = 5.0,
    tld_languages: Mapping[str, str] = TLD_LANGUAGES,
) -> DataFrame:
    """Return the `host`, predicted `language` and posterior `confidence` for each row of `page_id`, `url` and `html`.

    `text_language`, `declared_language` and `prior_language` show what each kind of evidence favours.
    Each level of the prior needs `prior_strength` pages to weigh as much as its parent level. A page is
    excluded from its own prior.

    A null or empty page has no text language or declaration; a null or empty URL has no host and falls
    back to the corpus prior. Ties are broken alphabetically. Duplicate rows count as separate pages of
    their host, and ids, including nulls, are passed through. Empty input returns no rows.
    """
    evidence = _extract_page_evidence(pages, model)
    num_languages = len(model.languages)
    language_codes = lit(list(model.languages))
    declared_index = coalesce(
        array_position(language_codes, col("declared_language")), lit(0)
    ).cast("int")

    declaration_counts = np.zeros((num_languages + 1, num_languages))
    for index, belief_sums in (
        evidence.groupBy(declared_index)
        .agg(_elementwise_sum("belief", num_languages))
        .collect()
    ):
        declaration_counts[index] = belief_sums
    corpus_prior = (declaration_counts.sum(axis=0) + 1) / (
        declaration_counts.sum() + num_languages
    )
    declared_likelihood = F.slice(
        double_array_literal(
            _declaration_likelihoods(declaration_counts, prior_strength).flat
        ),
        declared_index * num_languages + 1,
        num_languages,
    )

    host_priors = _compute_host_priors(
        evidence, model.languages, corpus_prior, prior_strength, tld_languages
    )
    joined = counted_lookup(evidence.where(isnotnull("host")), host_priors, "host")
    with_prior = joined.withColumn(
        "prior",
        _smoothed_distribution("in_host", "belief", col("by_domain"), prior_strength),
    ).unionByName(
        evidence.where(isnull("host")).withColumn(
            "prior", double_array_literal(corpus_prior)
        ),
        allowMissingColumns=True,
    )
    metadata_weights = zip_with(
        "prior", declared_likelihood, lambda prior, likelihood: prior * likelihood
    )
    posterior = _normalize_weights(
        zip_with(
            metadata_weights, "likelihood", lambda prior, likelihood: prior * likelihood
        )
    )

    def argmax_language(probabilities_col: str) -> Column:
        return element_at(
            language_codes,
            array_position(probabilities_col, array_max(probabilities_col)).cast("int"),
        )

    return with_prior.withColumn("posterior", posterior).select(
        "page_id",
        "host",
        argmax_language("posterior").alias("language"),
        array_max("posterior").alias("confidence"),
        when(array_max("belief") > 0, argmax_language("belief")).alias("text_language"),
        "declared_language",
        argmax_language("prior").alias("prior_language"),
    )
