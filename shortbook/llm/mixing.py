"""Mixing sources to target weights by thresholds on a hash, in built-in functions only.

Every document draws a number from its id. A source is taken whole as often as its target allows, and
once more up to a threshold on that number. The threshold is found from a histogram of the source's
words over the draws: only the bucket in which the budget runs out is counted again, more finely,
until it holds one document. The draws are never sorted, and applying the thresholds is a filter.

A document draws the same under every budget, so a smaller mix is always contained in a larger one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    nvl2,
    posexplode,
    regexp_count,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from shortbook.llm.columns import (
    WORD_PATTERN,
    double_array_literal,
    text_or_empty,
    flatten_record,
)
from shortbook.llm.twins import with_duplicate_index
from shortbook.operators.joins import skew_aware_join, union_all
from shortbook.operators.numbering import add_sequential_ids
from shortbook.scratch import materialize

_DRAW_BITS = 62
_PLAN_COLUMNS = "source_key", "budget", "source_size", "target", "epochs"


def _source_key(source: str = "source") -> Column:
    """The source as a join key under which null is a source like any other."""
    return coalesce(concat(lit("="), col(source).cast("string")), lit("")).alias(
        "source_key"
    )


def _with_random_draws(docs: DataFrame) -> DataFrame:
    """Each row as a `record` with its `draw`. Rows that share an id, or have none, are numbered to draw apart."""
    key = xxhash64(lit("mix"), col("doc_id").cast("long"))
    rows = docs.select(struct("*").alias("record"), key.alias("key"))
    repeated = rows.groupBy("key").count().filter("count > 1")
    numbered = with_duplicate_index(
        rows, repeated, [col("record.source"), xxhash64("record.text")]
    )
    bits = nvl2("twin", xxhash64("key", "twin"), "key")
    return numbered.select(
        "record", shiftrightunsigned(bits, 64 - _DRAW_BITS).alias("draw")
    )


def _materialize_sizes(drawn: DataFrame) -> DataFrame:
    size = regexp_count(text_or_empty("record.text"), lit(WORD_PATTERN)).cast("long")
    source = col("record.source").cast("string")
    return materialize(
        drawn.select(
            "record.doc_id", source.alias("source"), size.alias("size"), "draw"
        ),
        "sizes",
    )


def measure_documents(docs: DataFrame) -> DataFrame:
    """A stored table of each row's `doc_id`, `source`, `size` in words, and `draw`. A null text has no words."""
    return _materialize_sizes(_with_random_draws(docs))


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Give each `source`, in code-point order with null last, the next `weight` of the repeating `cycle`."""
    numbered = add_sequential_ids(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place", last=-1
    )
    return numbered.select(
        "source", double_array_literal(cycle)[col("place") % len(cycle)].alias("weight")
    )


def _solve_words_per_weight(sources: DataFrame, words: float) -> float:
    """The level at which all sources, each giving level times weight but at most its `cap`, give `words` together."""
    level, capped_before = 0.0, None
    while True:
        is_capped = col("cap") <= level * col("weight")
        capped, capped_words, open_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, col("cap"))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if capped == capped_before or not open_weight:
            return level
        level = max(level, (words - (capped_words or 0)) / open_weight)
        capped_before = capped


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budgets: Sequence[float], max_epochs: int
) -> DataFrame:
    """For each source and budget: the `target`, the whole `epochs` in it, and the words still `missing` after those."""
    totals = sizes.groupBy(_source_key()).agg(F.sum("size").alias("source_size"))
    weight = col("weight").cast("double")
    usable = weights.filter((weight > 0) & (weight < float("inf")))
    given = usable.groupBy(_source_key()).agg(F.max(weight).alias("weight"))
    joined = totals.join(given, "source_key", "left").fillna({"weight": 0.0})
    sources = materialize(
        joined.withColumn("cap", col("source_size") * max_epochs), "sources"
    )

    words = sources.agg(F.sum("source_size")).first()[0] or 0
    levels = double_array_literal(
        _solve_words_per_weight(sources, budget * words) for budget in budgets
    )
    rounded = F.round("target").cast("long")
    return (
        sources.select(
            "*", posexplode(double_array_literal(budgets)).alias("number", "budget")
        )
        .withColumn(
            "target",
            least(col("cap").cast("double"), levels[col("number")] * col("weight")),
        )
        .withColumn(
            "epochs", call_function("div", rounded, greatest("source_size", lit(1)))
        )
        .select(
            *_PLAN_COLUMNS,
            (rounded - col("epochs") * col("source_size")).alias("missing"),
        )
    )


def _find_boundary_buckets(
    draws: DataFrame, searched: DataFrame, buckets: int
) -> DataFrame:
    """Narrow each search from the draws `low` to `high` down to the bucket in which its `missing` words are reached."""
    inside = skew_aware_join(draws, searched, "source_key", "inner").filter(
        col("draw").between(col("low"), col("high"))
    )
    bucket = expr(f"(draw - low) div ((high - low) div {buckets} + 1)").alias("bucket")
    histogram = inside.groupBy(*_PLAN_COLUMNS, "missing", bucket).agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("low"),
        F.max("draw").alias("high"),
    )
    earlier = F.sum("words").over(
        Window.partitionBy("source_key", "budget").orderBy("bucket")
    ) - col("words")
    return histogram.withColumn("missing", col("missing") - earlier).filter(
        "0 <= missing AND missing < words"
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 1,
    buckets: int = 1024,
) -> DataFrame:
    """The stored thresholds that mix `measure_documents` by the `weight` of each `source`, for `with_copies`.

    Each budget is a multiple of all words, which the sources share by weight. No target exceeds
    `max_epochs` times the size of its source; the excess is shared among the others until none does.
    Documents are taken whole, so a source misses its target by at most half of one document.

    Null is a source of its own. A source without words, or without a positive and finite weight, gives
    nothing. Rows of one `doc_id`, null ones too, each count, and are taken or left one by one.
    """
    if buckets < 2:
        raise ValueError("a histogram needs at least two buckets")
    targets = materialize(
        _compute_source_targets(sizes, weights, sorted(set(budgets)), max_epochs),
        "targets",
    )
    settled = [
        targets.filter("missing = 0").select(
            *_PLAN_COLUMNS, lit(0).cast("long").alias("threshold")
        )
    ]
    searched = targets.filter("missing > 0").withColumns(
        {"low": lit(0), "high": lit((1 << _DRAW_BITS) - 1)}
    )
    draws = sizes.select(_source_key(), "draw", "size")
    while not searched.isEmpty():
        boundaries = materialize(
            _find_boundary_buckets(draws, searched, buckets), "boundaries"
        )
        threshold = col("low") + (2 * col("missing") >= col("words")).cast("long")
        settled.append(
            boundaries.filter("low = high").select(
                *_PLAN_COLUMNS, threshold.alias("threshold")
            )
        )
        searched = boundaries.filter("low < high").drop("bucket", "words")
    return union_all(settled)


def _apply_mix_plan(drawn: DataFrame, plan: DataFrame) -> DataFrame:
    planned = skew_aware_join(
        drawn.select("*", _source_key("record.source")), plan, "source_key", "inner"
    )
    return planned.withColumn(
        "copies", col("epochs") + (col("draw") < col("threshold")).cast("long")
    )


def with_copy_counts(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Each row of `measure_documents` once per `budget`, with `source_size`, `target` and the `copies` to take.

    Sources that the plan has not seen are left out, and an empty table gives an empty result.
    """
    drawn = sizes.select(struct("*").dropFields("draw").alias("record"), "draw")
    return flatten_record(
        _apply_mix_plan(drawn, plan), "budget", "source_size", "target", "copies"
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, budget: float = 1.0, max_epochs: int = 1
) -> DataFrame:
    """The mix itself: each row of `docs`, unchanged, as many times as `plan_mix` takes it."""
    drawn = _with_random_draws(docs)
    decided = _apply_mix_plan(
        drawn, plan_mix(_materialize_sizes(drawn), weights, [budget], max_epochs)
    )
    return flatten_record(
        decided.withColumn(
            "copy", explode(array_repeat(lit(0), col("copies").cast("int")))
        )
    )
