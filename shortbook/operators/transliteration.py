"""Transliterate names from any script to ASCII.

Names are tokenized into *units*: single characters, or short sequences that are transliterated together.
Transliteration uses the ICU library bundled with Spark. Only distinct units are collected to the
driver, and their number is bounded by the scripts' alphabets regardless of the number of names.
"""

import re
import unicodedata
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    upper,
    when,
)

from shortbook.functions.names import is_ascii
from shortbook.operators.joins import skew_aware_join
from shortbook.scratch import materialize

ICU_RULES = "Any-Latin; Latin-ASCII"

_UNIT_PATTERNS = (
    # A kana with an optional leading gemination mark and optional trailing voicing mark, small kana and length mark.
    "[っッｯ]?[ぁ-ゖァ-ヺｦ-ﾝ][\u3099\u309aﾞﾟ]?[ぁぃぅぇぉゃゅょァィゥェォャュョｧ-ｮ]?[ーｰ]?",
    # An Indic letter with its vowel sign, nasal sign or virama.
    r"[\u0900-\u0dff&&\p{L}][\u0900-\u0dff&&\p{M}]{1,2}",
    # Greek diphthongs, and gamma before a velar consonant.
    "(?iu:[αεηο][υύ](?!\u0308)|γ[γκξχ])",
    "(?s:.)",
)

# Passport romanization of the Cyrillic letters that ICU renders with a diacritic or modifier.
CYRILLIC_ROMANIZATION = {
    "ж": "zh",
    "й": "i",
    "х": "kh",
    "ц": "ts",
    "ч": "ch",
    "ш": "sh",
    "щ": "shch",
    "ъ": "",
    "ь": "",
    "ю": "iu",
    "я": "ia",
}

# Per-letter overrides for alternate romanization schemes. The first combines German-style Cyrillic
# with classical Greek; the second is modern Greek.
ALTERNATE_ROMANIZATIONS = (
    {
        "в": "w",
        "ж": "sch",
        "з": "s",
        "й": "j",
        "х": "ch",
        "ц": "z",
        "ч": "tsch",
        "ш": "sch",
        "щ": "schtsch",
        "ю": "ju",
        "я": "ja",
        "υ": "u",
        "χ": "kh",
    },
    {"β": "v", "η": "i", "φ": "f"},
)

# Differences between the Hepburn and Kunrei romanizations of kana.
HEPBURN_TO_KUNREI = {
    "shi": "si",
    "chi": "ti",
    "tsu": "tu",
    "fu": "hu",
    "jji": "zzi",
    "ji": "zi",
    "sh": "sy",
    "ch": "ty",
    "jj": "zzy",
    "j": "zy",
}


def _transliterate_unit(unit: str, to_latin: Callable[[str], str]) -> str:
    """Transliterate a unit to ASCII. Unmapped letters fall back to their code point, so names stay distinct."""
    romanized = CYRILLIC_ROMANIZATION.get(unit.lower())
    if romanized is not None:
        return romanized.capitalize() if unit.isupper() else romanized
    normalized = unicodedata.normalize(
        "NFKD", to_latin(unicodedata.normalize("NFC", unit))
    )
    is_letter = unicodedata.category(unit[0]) in ("Lu", "Ll", "Lo")
    normalized = normalized.encode("ascii", "ignore").decode()
    # ICU emits a tilde for a small kana that cannot combine with a preceding character.
    return (
        (normalized.replace("~", "") or f"U{ord(unit[0]):04X}")
        if is_letter
        else normalized
    )


def _get_transliteration_variants(
    unit: str, to_latin: Callable[[str], str]
) -> list[str]:
    """Return a unit's default transliteration, followed by one for each alternate scheme."""
    default = _transliterate_unit(unit, to_latin)
    lowercase = unit.lower()
    if re.search("HIRAGANA|KATAKANA", unicodedata.name(unit[0], "")):
        return [
            default,
            *[
                re.sub(
                    "|".join(HEPBURN_TO_KUNREI),
                    lambda match: HEPBURN_TO_KUNREI[match[0]],
                    default,
                )
            ]
            * len(ALTERNATE_ROMANIZATIONS),
        ]
    unaccented = "".join(
        char
        for char in unicodedata.normalize("NFD", lowercase)
        if not unicodedata.combining(char)
    )
    return [
        default,
        *(
            scheme.get(lowercase) or scheme.get(unaccented, default)
            for scheme in ALTERNATE_ROMANIZATIONS
        ),
    ]


def _is_in_uppercase_run(units: Column, index: Column) -> Column:
    """Return whether a unit is in a run of uppercase letters, so its whole transliteration should be uppercased."""

    def starts_with(offset: int, category: str) -> Column:
        return coalesce(get(units, index + offset), lit("")).rlike(
            rf"\A\p{{{category}}}"
        )

    return starts_with(0, "Lu") & (
        starts_with(1, "Lu") | (starts_with(-1, "Lu") & ~starts_with(1, "Ll"))
    )


def transliterate(names: DataFrame, column: str) -> DataFrame:
    """Return each distinct value of `column` with its `ascii_name` and its alternate romanizations, `other_names`."""
    spark = names.sparkSession
    names = names.select(column).distinct()
    is_ascii_name = is_ascii(col(column))
    units = (
        names.filter(~is_ascii_name)
        .withColumn(
            "units", regexp_extract_all(column, lit("|".join(_UNIT_PATTERNS)), 0)
        )
        .select(column, "units", posexplode("units").alias("place", "unit"))
        .select(
            column,
            "place",
            "unit",
            _is_in_uppercase_run(col("units"), col("place")).alias("in_capitals"),
        )
    )

    distinct_units = [row.unit for row in units.select("unit").distinct().collect()]
    to_latin = spark._jvm.com.ibm.icu.text.Transliterator.getInstance(
        ICU_RULES
    ).transliterate
    variant_lookup = pa.table(
        {
            "unit": distinct_units,
            "readings": [
                _get_transliteration_variants(unit, to_latin) for unit in distinct_units
            ],
        },
        pa.schema([("unit", pa.string()), ("readings", pa.list_(pa.string()))]),
    )
    joined = skew_aware_join(
        units, materialize(spark.createDataFrame(variant_lookup), "readings"), "unit"
    )
    units_by_name = joined.groupBy(column).agg(
        sort_array(collect_list(struct("place", "in_capitals", "readings")))
    )

    def build_name(scheme_index: int) -> Column:
        def get_variant(unit: Column) -> Column:
            return when(unit.in_capitals, upper(unit.readings[scheme_index])).otherwise(
                unit.readings[scheme_index]
            )

        return array_join(transform("units", get_variant), "")

    default_name, *alternate_names = map(
        build_name, range(1 + len(ALTERNATE_ROMANIZATIONS))
    )
    transliterated = units_by_name.toDF(column, "units").select(
        column, default_name, array(*alternate_names)
    )
    unchanged = names.filter(is_ascii_name).select(
        column, col(column).alias("ascii_name"), array()
    )
    return transliterated.union(unchanged).toDF(column, "ascii_name", "other_names")
