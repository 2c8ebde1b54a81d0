"""Column expressions and small DataFrame transformations shared across operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    expr,
    get,
    lit,
    octet_length,
    shiftrightunsigned,
    size,
    split,
    transform,
    when,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total UTF-8 size of all texts, which operators use to size their units of work."""
    return docs.agg(F.sum(octet_length(text_or_empty()))).first()[0] or 0


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash `keys` to a pseudorandom number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def double_array_literal(values: Iterable[float]) -> Column:
    """Build a constant double array from one string literal, which is much faster than a literal per element."""
    return split(lit(",".join(repr(float(value)) for value in values)), ",").cast(
        "array<double>"
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` uses it for each element of an array."""
    return transform(array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative `combine`, in O(n log n).

    Appending to an accumulator instead would copy it once per element.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(get(acc, i - stride), x)).otherwise(
                x
            ),
        )

    strides = expr(f"array({', '.join(str(1 << power) for power in range(31))})")
    return bind_once(
        values,
        lambda arr: aggregate(
            F.filter(strides, lambda stride: stride < size(arr)), arr, scan_step
        ),
    )


def bounded_sample(df: DataFrame, limit: int, key: str = "doc_id") -> DataFrame:
    """Sample at most `limit` rows for model fitting, taking the lowest `key` hashes regardless of partitioning."""
    row_count = df.count()
    if row_count <= limit:
        return df
    random_value = deterministic_uniform(lit("sample"), key)
    oversample_fraction = 2 * limit / row_count
    candidates = df.select(random_value.alias("draw")).filter(
        col("draw") < oversample_fraction
    )
    cutoff_row = candidates.orderBy("draw").offset(limit).first()
    return df.filter(
        random_value < (cutoff_row[0] if cutoff_row else oversample_fraction)
    )


def flatten_record(df: DataFrame, *added_columns: str) -> DataFrame:
    """Flatten the `record` struct and append `added_columns`, which replace fields of the same name.

    Operators wrap their input in this struct to avoid name collisions with their internal columns.
    """
    fields = [
        name
        for name in df.schema["record"].dataType.names
        if name.lower() not in added_columns
    ]
    return df.select(
        *(col("record")[name].alias(name) for name in fields), *added_columns
    )
