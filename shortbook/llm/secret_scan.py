"""Finding and redacting secrets, in built-in functions only.

Fixed patterns find secrets of known shapes. Any other long token is held against two character Markov
models, one of random strings and one of ordinary words and identifiers, and is a secret if the
log-likelihood ratio clearly favours the first. A scan is a projection: it shuffles nothing.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass
from math import log
from operator import sub

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    exists,
    explode,
    get,
    greatest,
    initcap,
    instr,
    isnotnull,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from shortbook.llm.columns import (
    bounded_sample,
    double_array_literal,
    bind_once,
    prefix_scan,
    text_or_empty,
)

# The kinds of span, in the order in which those with the same start are listed.
PATTERN_KINDS = "assign", "access", "hex"
SECRET_KINDS = *PATTERN_KINDS, "random"

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_VALUE_LENGTH = 8
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{12,}"
HEX_STRING_PATTERN = r"[0-9a-f]{32,}"
LONG_TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{16,}={0,2}"

# The states of the models, from 1. State 0 is the start of a token, and any other character.
ALPHABET = string.ascii_lowercase + string.ascii_uppercase + string.digits + "+/_-"
_NUM_STATES = len(ALPHABET) + 1

# Words that identifiers are commonly made of, so that a corpus of prose also teaches what code looks like.
IDENTIFIER_WORDS = """
    abstract access account adapter address application array async attribute authentication background base64 buffer
    builder button cache callback check child class client column command config connection context controller
    convert count create current customer database default delete dependency descriptor directory display document
    element employee enable encode error event exception execute export factory field file filter find format function
    generate get global group handler header helper http image implementation index initialize input instance
    interface invalid item job json key keyboard layout length library listener load lock logger manager mapping max
    message method minimum model module name network next node normalize number object offset option order output
    package parameter parse path payment pool previous process project property provider query queue read request
    resource response result retry schema search security serialize server service session set settings sha256 size
    source start status storage stream string subject system table template thread timeout transaction type unique
    update user utf8 v2 validate value version view warning width window with worker wrapper write x86 zone 2024
""".split()

_SPANS_SCHEMA = "array<struct<start: int, rank: int, end: int, match_start: int>>"


def _state_indices(token: Column) -> Column:
    return transform(
        split(token, ""), lambda character: instr(lit(ALPHABET), character)
    )


def _transition_indices(token: Column) -> Column:
    """For each character, the number of the step to it from the one before."""

    def steps(states: Column) -> Column:
        return transform(
            states,
            lambda state, at: coalesce(get(states, at - 1), lit(0)) * _NUM_STATES
            + state,
        )

    return bind_once(_state_indices(token), steps)


@dataclass(frozen=True)
class RandomnessModel:
    """The log-likelihood ratio of each transition, random against ordinary.

    A token is random if its ratios add up to `least_total` nats, and to `least_mean` per character.
    """

    log_ratios: tuple[float, ...]
    least_total: float = 12.0
    least_mean: float = 0.5

    def log_ratio(self, token: Column) -> Column:
        ratios = double_array_literal(self.log_ratios)
        return aggregate(
            _transition_indices(token),
            lit(0.0),
            lambda total, step: total + ratios[step],
        )

    def is_random(self, token: Column) -> Column:
        return self.log_ratio(token) >= greatest(
            lit(self.least_total), self.least_mean * length(token)
        )


def _log_probabilities(counts: list[int]) -> list[float]:
    """The log of each transition's probability, with one more observation of every transition."""
    totals = [
        sum(counts[state * _NUM_STATES : (state + 1) * _NUM_STATES])
        for state in range(_NUM_STATES)
    ]
    return [
        log((count + 1) / (totals[step // _NUM_STATES] + _NUM_STATES))
        for step, count in enumerate(counts)
    ]


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov models to the rows of `token` and `is_random`.

    Rows with a null or an empty token are ignored. Without samples the models are equal and find
    nothing. Only the transition counts are collected, a few thousand numbers. Padding says nothing, and
    a repeated character never speaks for randomness, since rulers and placeholders consist of those.
    """
    usable = samples.filter((length("token") > 0) & isnotnull("is_random"))
    steps = usable.select(
        col("is_random").cast("boolean"),
        explode(_transition_indices(col("token"))).alias("step"),
    )
    counts = {True: [0] * _NUM_STATES**2, False: [0] * _NUM_STATES**2}
    for is_random, step, count in steps.groupBy("is_random", "step").count().collect():
        counts[is_random][step] = count
    ratios = list(
        map(sub, _log_probabilities(counts[True]), _log_probabilities(counts[False]))
    )
    for state in range(_NUM_STATES):
        ratios[state * _NUM_STATES] = 0.0
        ratios[state * _NUM_STATES + state] = min(
            ratios[state * _NUM_STATES + state], 0.0
        )
    return RandomnessModel(tuple(round(ratio, 3) for ratio in ratios))


def _choose_by_hash(choices: Column, *draw: Column | str) -> Column:
    return choices[pmod(xxhash64(*draw), size(choices))]


def build_labelled_samples(
    docs: DataFrame, sample_docs: int = 2000, generated: int = 20_000
) -> DataFrame:
    """Rows of `token` and `is_random` for a corpus that comes without labelled secrets.

    In at most `sample_docs` documents, keys of known shapes are random and all other distinct words
    ordinary. To these come `generated` hash digests in the usual encodings of keys, and as many
    identifiers in the usual styles of naming.
    """
    keys = f"{ACCESS_KEY_PATTERN}|{HEX_STRING_PATTERN}"
    outside_assignments = regexp_replace(text_or_empty(), ASSIGNMENT_PATTERN, " ")
    tokens = array_distinct(
        regexp_extract_all(outside_assignments, lit("[A-Za-z0-9+/_-]{3,}"), 0)
    )
    found = (
        bounded_sample(docs, sample_docs)
        .select(explode(tokens).alias("token"))
        .distinct()
    )

    digest = sha2(col("id").cast("string"), 256)
    base64 = F.base64(unhex(digest))
    plain = translate(base64, "+/=", "")
    encodings = array(
        digest, base64, translate(base64, "+/", "-_"), plain, upper(plain), lower(plain)
    )
    vocabulary = split(lit(" ".join(IDENTIFIER_WORDS)), " ")
    words = concat_ws(
        " ", *(_choose_by_hash(vocabulary, "id", lit(place)) for place in range(3))
    )

    def styles(name: Column) -> Column:
        joined = (replace(name, lit(" "), lit(joint)) for joint in ("", "_", "-", "/"))
        return array(
            *joined, replace(initcap(name), lit(" ")), translate(upper(name), " ", "_")
        )

    both = array(
        _choose_by_hash(bind_once(words, styles), "id"),
        bind_once(encodings, lambda forms: _choose_by_hash(forms, "id")),
    )
    made = docs.sparkSession.range(generated).select(
        posexplode(both).alias("is_random", "token")
    )
    labelled = found.withColumn("is_random", col("token").rlike(keys))
    return labelled.unionByName(made.withColumn("is_random", col("is_random") == 1))


def _find_pattern_spans(
    text: Column,
    kind: str,
    pattern: str,
    group: int = 0,
    accept: Callable[[Column], Column] = isnotnull,
) -> Column:
    """Where `group`, which must end the match, lies in the leftmost non-overlapping matches that it is accepted in.

    Offsets are the running lengths of the matches and of the gaps between them.
    """

    def secret(match: Column) -> Column:
        return regexp_extract(match, pattern, group) if group else match

    def span(match: Column, end: Column) -> Column:
        found = struct(
            end - length(secret(match)),
            lit(SECRET_KINDS.index(kind)),
            end,
            end - length(match),
        )
        return when(match.isNotNull() & accept(secret(match)), found)

    def locate(matches: Column) -> Column:
        lengths = zip_with(
            split(text, pattern),
            matches,
            lambda gap, match: length(gap) + length(match),
        )
        spans = array_compact(
            zip_with(
                matches, prefix_scan(lengths, lambda left, right: left + right), span
            )
        )
        any_accepted = exists(matches, lambda match: accept(secret(match)))
        return when(any_accepted, spans.cast(_SPANS_SCHEMA)).otherwise(
            array().cast(_SPANS_SCHEMA)
        )

    return bind_once(regexp_extract_all(text, lit(pattern), 0), locate)


def find_secret_spans(text: Column, model: RandomnessModel) -> Column:
    """The secrets in a text as `kind`, `start` and exclusive `end` in code points, by start and then by `KINDS`.

    The secret in an assignment is the value; `match_start` is where the name before it begins, and for other
    kinds the same as `start`. Spans of different kinds may overlap, but a random token is left out if a
    pattern has found just that span.
    """
    found = concat(
        _find_pattern_spans(
            text,
            "assign",
            ASSIGNMENT_PATTERN,
            group=2,
            accept=lambda value: length(value) >= MIN_ASSIGNED_VALUE_LENGTH,
        ),
        _find_pattern_spans(text, "access", ACCESS_KEY_PATTERN),
        _find_pattern_spans(text, "hex", HEX_STRING_PATTERN),
        _find_pattern_spans(text, "random", LONG_TOKEN_PATTERN, accept=model.is_random),
    )

    def without_echoes(spans: Column) -> Column:
        def is_news(span: Column, at: Column) -> Column:
            before = get(spans, at - 1)
            is_echo = span["start"].eqNullSafe(before["start"]) & (
                span["end"] <= before["end"]
            )
            return (span["rank"] < len(PATTERN_KINDS)) | ~is_echo

        return F.filter(spans, is_news)

    def named(span: Column) -> Column:
        kind = lit(list(SECRET_KINDS))[span["rank"]]
        return struct(
            kind.alias("kind"),
            *(span[name].alias(name) for name in ("start", "end", "match_start")),
        )

    return transform(bind_once(sort_array(found), without_echoes), named)


def scan_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """Add `secrets`, the `secret_spans` of the whole text, to every row, whatever its id and however often it repeats.

    A null or empty text has none. An empty table gives an empty result.
    """
    return docs.withColumn("secrets", find_secret_spans(text_or_empty(), model))


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """`text` with one `mask` in place of each set of overlapping spans.

    The cuts are made in UTF-32, where finding an offset takes no walk from the start of the text.
    """

    def cut(wide: Column, covered: Column) -> Column:
        def gap(start: Column, end: Column) -> Column:
            byte_order_mark = lit(b"\x00\x00\xfe\xff")
            return decode(
                concat(
                    byte_order_mark, substring(wide, 4 * start + 1, 4 * (end - start))
                ),
                "UTF-32",
            )

        def piece(span: Column, at: Column) -> Column:
            done = coalesce(get(covered, at - 1), lit(0))
            return when(
                span["start"] >= done, concat(gap(done, span["start"]), lit(mask))
            )

        return concat(
            array_join(transform(spans, piece), ""),
            gap(array_max(covered), length(text)),
        )

    ends = prefix_scan(spans["end"], greatest)
    return bind_once(
        encode(text, "UTF-32"),
        lambda wide: bind_once(ends, lambda covered: cut(wide, covered)),
    )


def redact_secrets(
    docs: DataFrame, model: RandomnessModel, mask: str = "[REDACTED]"
) -> DataFrame:
    """Every row, with the secrets in its `text` replaced by `mask`. Other texts, null ones too, stay as they are."""
    text = col("text").cast("string")

    def redacted(spans: Column) -> Column:
        return when(size(spans) > 0, _mask_spans(text, spans, mask)).otherwise(text)

    return docs.withColumn(
        "text", bind_once(find_secret_spans(text_or_empty(), model), redacted)
    )
