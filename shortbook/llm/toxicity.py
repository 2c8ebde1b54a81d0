"""Toxicity scoring with a weighted lexicon, matched in a single pass by an Aho-Corasick automaton.

Texts and entries are normalized first, so homoglyphs and leetspeak cannot evade matching. An entry is a
word, a phrase or a stem (word prefix). Match weights are summed, excluding matches inside an allowlisted
phrase, and divided by the text length. The lexicon can be supplied or learned from labels.
"""

import re
import unicodedata
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    ln,
    make_valid_utf8,
    when,
)

from shortbook.llm.columns import bounded_sample, text_or_empty
from shortbook.scratch import materialize

# Texts that score at or above this threshold are toxic.
TOXICITY_THRESHOLD = 0.7

# Smoothing term added to every word count, so a single weak match cannot flag a short text.
LENGTH_PRIOR = 100

# Maps each ASCII letter to the lowercase Cyrillic and Greek letters and the digits that resemble it.
# Since 1 can replace either i or l, both normalize to the same letter.
HOMOGLYPHS = {
    "a": "аα4",
    "b": "вβ8",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε3",
    "g": "ɡ9",
    "h": "нһη",
    "i": "іιıl1",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "пν",
    "o": "оο0",
    "p": "рρ",
    "s": "ѕ5",
    "t": "тτ7",
    "u": "υ",
    "w": "ѡω",
    "x": "хχ",
    "y": "у",
}

# Symbols that are read as letters when they precede an alphanumeric character, and as punctuation otherwise.
SYMBOL_TO_LETTER = {"@": "a", "$": "s", "!": "i", "|": "i"}

# Allowlist of common phrases in which an abusive word has a harmless meaning.
HARMLESS_PHRASES = (
    "clown fish",
    "circus clown",
    "dumb terminal",
    "garbage collection",
    "garbage collector",
    "guinea pig",
    "idiot proof",
    "jerk chicken",
    "killer whale",
    "knee jerk",
    "loser tree",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash bin",
    "trash can",
    "trash folder",
)

# Common English insults, for seeding the lexicon when there are too few labels to learn them.
COMMON_INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "degenerate",
    "dimwit",
    "disgusting",
    "dumb",
    "dumbass",
    "fuck*",
    "halfwit",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "lowlife",
    "moron",
    "nitwit",
    "pathetic",
    "scum",
    "scumbag",
    "shithead",
    "stupid",
    "trash",
    "vermin",
    "worthless",
)

_STEM_LENGTHS = range(4, 10)
_HOMOGLYPH_TO_LETTER = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_SYMBOL_RUN_PATTERN = re.compile(r"[@$!|]+")


class TextNormalizer(dict):
    """Normalizes text. The dict itself is a lazily populated translation table for `str.translate`."""

    def __missing__(self, codepoint: int) -> str:
        decomposed = unicodedata.normalize("NFKD", chr(codepoint)).casefold()
        visible = (
            char
            for char in decomposed
            if unicodedata.category(char) not in ("Mn", "Me", "Cf")
        )
        self[codepoint] = "".join(
            (
                _HOMOGLYPH_TO_LETTER.get(char, char)
                if char.isalnum() or char in SYMBOL_TO_LETTER
                else " "
            )
            for char in visible
        )
        return self[codepoint]

    def words(self, text: str) -> list[str]:
        """Tokenize text into normalized lowercase words, stripping accents and invisible characters."""

        def replace_symbols(match: re.Match) -> str:
            is_leetspeak = (
                len(match[0]) <= 2
                and match.string[match.end() : match.end() + 1].isalnum()
            )
            return (
                "".join(SYMBOL_TO_LETTER[symbol] for symbol in match[0])
                if is_leetspeak
                else " "
            )

        return _SYMBOL_RUN_PATTERN.sub(replace_symbols, text.translate(self)).split()


@dataclass(frozen=True)
class Lexicon:
    """Weighted entries, where a trailing `*` marks a stem. A density of `toxic_density` scores `TOXICITY_THRESHOLD`."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = HARMLESS_PHRASES
    toxic_density: float = 0.005


class LexiconMatcher:
    """Matches a lexicon against normalized, space-delimited words using an Aho-Corasick automaton."""

    def __init__(self, lexicon: Lexicon):
        self._folding = TextNormalizer()
        self._automaton = ahocorasick.Automaton()
        for entry, weight in [
            *sorted(lexicon.weights.items()),
            *((phrase, None) for phrase in lexicon.exceptions),
        ]:
            if words := self._folding.words(entry):
                pattern = " " + " ".join(words) + ("" if entry.endswith("*") else " ")
                self._automaton.add_word(pattern, (len(pattern), weight))
        self._automaton.make_automaton()

    def density(self, text: str) -> float:
        """Return the matched weight per word. If several entries start at the same word, only the longest counts."""
        if not len(self._automaton):
            return 0.0
        words = self._folding.words(text)
        weights = {}
        excluded_offsets = set()
        for end, (length, weight) in self._automaton.iter(f" {' '.join(words)} "):
            if weight is None:
                excluded_offsets.update(range(end - length + 1, end))
            else:
                weights[end - length + 1] = weight
        return sum(
            weight for start, weight in weights.items() if start not in excluded_offsets
        ) / (len(words) + LENGTH_PRIOR)


def _match_density(text: Column, lexicon: Lexicon) -> Column:
    @arrow_udf("double")
    def density(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(lexicon)
        for texts in batches:
            yield pa.array(
                [max(matcher.density(text.as_py()), 0.0) for text in texts],
                pa.float64(),
            )

    return density(make_valid_utf8(text))


def toxicity_score(text: Column, lexicon: Lexicon) -> Column:
    """Return a score that is 0 for text with no matches and approaches 1 as the matched weight per word grows."""
    return 1 - F.pow(
        lit(1 - TOXICITY_THRESHOLD),
        _match_density(text, lexicon) / lexicon.toxic_density,
    )


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a toxicity `score` for the full text of every row, regardless of its id and including duplicates.

    Null and empty texts score 0, as do all texts if the lexicon is empty. Empty input produces no rows.
    """
    return docs.withColumn("score", toxicity_score(text_or_empty(), lexicon))


def drop_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the rows that `score_toxicity` scores below `TOXICITY_THRESHOLD`, unchanged."""
    return docs.filter(toxicity_score(text_or_empty(), lexicon) < TOXICITY_THRESHOLD)


def _extract_candidate_entries(words: Iterable[str]) -> set[str]:
    unique_words = set(words)
    return unique_words.union(
        word[:length] + "*"
        for length in _STEM_LENGTHS
        for word in unique_words
        if len(word) >= length
    )


def _normalize_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Normalize the texts and add `family`, a MinHash of five-word shingles that near-duplicates usually share."""
    normalizer = TextNormalizer()
    for batch in batches:
        texts, minhashes = [], []
        for text in batch["text"]:
            words = normalizer.words(text.as_py())
            texts.append(" ".join(words))
            shingles = (
                " ".join(words[start : start + 5])
                for start in range(max(len(words) - 4, 1))
            )
            minhashes.append(min(zlib.crc32(shingle.encode()) for shingle in shingles))
        columns = {
            "text": pa.array(texts, pa.string()),
            "family": pa.array(minhashes, pa.int64()),
        }
        yield pa.record_batch({**columns, "toxic": batch["toxic"]})


def _count_entries_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 2000):
            counts_by_label = {True: Counter(), False: Counter()}
            for example in batch.slice(start, 2000).to_pylist():
                counts_by_label[example["toxic"]].update(
                    _extract_candidate_entries(example["text"].split())
                )
            for is_toxic, counts in counts_by_label.items():
                if counts:
                    columns = {
                        "entry": [*counts],
                        "toxic": [is_toxic] * len(counts),
                        "texts": [*counts.values()],
                    }
                    yield pa.record_batch(columns)


def _aggregate_entry_counts(examples: DataFrame) -> DataFrame:
    """Count the examples that contain each `entry` (`texts`) and how many of those are toxic (`hits`)."""
    partial_counts = examples.mapInArrow(
        _count_entries_in_batches, "entry string, toxic boolean, texts long"
    )
    count_aggs = F.sum(when(col("toxic"), col("texts")).otherwise(0)).alias(
        "hits"
    ), F.sum("texts").alias("texts")
    return materialize(partial_counts.groupBy("entry").agg(*count_aggs), "entry-counts")


def _select_predictive_entries(
    entry_counts: DataFrame, min_precision: float, min_llr: float, limit: int
) -> dict[str, float]:
    """Return the entries that occur in toxic texts far more often than by chance, weighted by precision above chance."""
    total_hits, total_texts = entry_counts.agg(F.sum("hits"), F.sum("texts")).first()
    if not total_hits or total_hits == total_texts:
        return {}
    base_rate = total_hits / total_texts
    hits = col("hits")
    texts = col("texts")
    non_toxic_llr = coalesce(
        (texts - hits) * ln((1 - hits / texts) / (1 - base_rate)), lit(0.0)
    )
    llr = hits * ln(hits / texts / base_rate) + non_toxic_llr
    weight = ((hits + base_rate) / (texts + 1) - base_rate) / (1 - base_rate)
    predictive_entries = entry_counts.filter(
        (hits / texts >= max(min_precision, base_rate)) & (llr >= min_llr)
    )
    return dict(
        predictive_entries.orderBy(llr.desc(), "entry")
        .select("entry", weight)
        .limit(limit)
        .collect()
    )


def _filter_seed_entries(
    entry_counts: DataFrame, presumed: Sequence[str], min_precision: float
) -> dict[str, float]:
    """Weight the seed entries by precision, smoothed with one toxic example, and drop those below `min_precision`."""
    normalizer = TextNormalizer()
    weights = {
        " ".join(normalizer.words(entry)) + "*" * entry.endswith("*"): 1.0
        for entry in presumed
    }
    seed_counts = entry_counts.filter(col("entry").isin(list(weights)))
    weights.update(
        seed_counts.selectExpr("entry", "(hits + 1) / (texts + 1)").collect()
    )
    return {
        entry: weight for entry, weight in weights.items() if weight >= min_precision
    }


def _find_best_threshold(densities: np.ndarray, is_toxic: np.ndarray) -> float | None:
    """Return the threshold that misclassifies the fewest examples, as the midpoint of two adjacent densities."""
    unique_densities, inverse = np.unique(densities, return_inverse=True)
    if len(unique_densities) < 2 or is_toxic.all() or not is_toxic.any():
        return None
    best_index = np.cumsum(np.bincount(inverse, np.where(is_toxic, 1, -1)))[
        :-1
    ].argmin()
    return float(unique_densities[best_index : best_index + 2].mean())


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_entries: int = 20_000,
    min_precision: float = 0.7,
    min_llr: float = 8.0,
    exceptions: Sequence[str] = HARMLESS_PHRASES,
    presumed: Sequence[str] = (),
) -> Lexicon:
    """Learn entries, weights and the density threshold from at most `max_examples` rows of `labels` (`doc_id`, `toxic`).

    A word or stem becomes an entry if at least `min_precision` of the texts containing it are toxic, and its
    log-likelihood ratio (LLR) against the base rate is at least `min_llr`. The top `max_entries` by LLR are kept.
    The seed entries in `presumed` are exempt from the LLR test, and are kept unless the labels contradict them.

    Duplicate and near-duplicate texts count once per label. Null labels and null ids are ignored.
    Without both toxic and non-toxic examples nothing is learned, and only the seed entries remain.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    texts = docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    labelled = texts.join(
        broadcast(bounded_sample(valid_labels, max_examples)), "doc_id"
    )
    normalized = labelled.mapInArrow(
        _normalize_examples, "text string, family long, toxic boolean"
    )
    examples = materialize(
        normalized.groupBy("family", "toxic").agg(F.min("text").alias("text")),
        "toxicity-examples",
    )

    entry_counts = _aggregate_entry_counts(examples)
    learned_weights = _select_predictive_entries(
        entry_counts, min_precision, min_llr, max_entries
    )
    lexicon = Lexicon(
        _filter_seed_entries(entry_counts, presumed, min_precision) | learned_weights,
        exceptions,
    )
    scored = examples.select(_match_density(col("text"), lexicon), "toxic").toArrow()
    threshold = _find_best_threshold(*(column.to_numpy() for column in scored.columns))
    return replace(lexicon, toxic_density=threshold) if threshold else lexicon
