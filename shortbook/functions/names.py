"""ASCII folding and match keys for holder names."""

import unicodedata
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    translate,
    when,
)

PREFIX_LENGTH = 5

# Characters removed when building a name key.
KEY_IGNORED_CHARS = ",. "

# Latin letters that fold to two ASCII letters.
MULTI_CHAR_FOLDS = {
    "ß": "ss",
    "ẞ": "SS",
    "Æ": "AE",
    "æ": "ae",
    "Œ": "OE",
    "œ": "oe",
    "Þ": "Th",
    "þ": "th",
}

# ASCII equivalents of typographic punctuation and of letters with no Unicode decomposition.
SINGLE_CHAR_FOLDS = {
    "Ø": "O",
    "ø": "o",
    "Ł": "L",
    "ł": "l",
    "Đ": "D",
    "đ": "d",
    "Ð": "D",
    "ð": "d",
    "Ħ": "H",
    "ħ": "h",
    "ı": "i",
    "‘": "'",
    "’": "'",
    "“": '"',
    "”": '"',
    "\N{EN DASH}": "-",
    "\N{NO-BREAK SPACE}": " ",
}

# Legal form suffixes, without punctuation or spaces. The same firm may spell its suffix several ways or omit it.
LEGAL_FORMS = (
    "ag aktiengesellschaft as bv corp corporation gmbh inc incorporated limited limitedliabilitycompany "
    "limitedliabilitypartnership limitedpartnership llc llp lp ltd nv plc sa sarl"
).split()

# Unicode blocks containing accented Latin letters.
LATIN_BLOCKS = (range(0x00C0, 0x0250), range(0x1E00, 0x1F00))


def _build_char_folds() -> dict[str, str]:
    """Build the single-character folding map from NFD decompositions and `SINGLE_CHAR_FOLDS`."""
    decomposed = {
        chr(code): unicodedata.normalize("NFD", chr(code))
        for code in chain(*LATIN_BLOCKS)
    }
    base_letters = {
        letter: parts[0] for letter, parts in decomposed.items() if len(parts) > 1
    }
    return {
        letter: SINGLE_CHAR_FOLDS.get(base, base)
        for letter, base in base_letters.items()
    } | SINGLE_CHAR_FOLDS


_CHAR_FOLDS = _build_char_folds()


def is_ascii(text: Column) -> Column:
    """Check whether the text contains only single-byte (ASCII) characters."""
    return octet_length(text) == F.length(text)


def fold_name(name: Column) -> Column:
    """Strip accents from Latin letters and normalize typographic punctuation. Other scripts are unchanged."""
    folded = regexp_replace(name, r"(?<=\p{IsLatin})\p{M}+", "")
    folded = translate(folded, "".join(_CHAR_FOLDS), "".join(_CHAR_FOLDS.values()))
    for letter, replacement in MULTI_CHAR_FOLDS.items():
        folded = replace(folded, lit(letter), lit(replacement))
    return when(is_ascii(name), name).otherwise(folded)


def name_key(name: Column) -> Column:
    """Lowercase a name and remove commas, dots and spaces: `A.B, C-D&E` becomes `abc-d&e`."""
    return translate(lower(name), KEY_IGNORED_CHARS, "")


def name_prefix(key: Column, length: int = PREFIX_LENGTH) -> Column:
    """Return the prefix of a name key, used to match one-off typos to the correct spelling."""
    return substring(key, 1, length)


def name_keys(column: str) -> dict[str, Column]:
    """Return the full and prefix match keys of a name column, for use with `withColumns`."""
    key = name_key(col(column))
    return {"clr_name": key, "cut_name": name_prefix(key)}


def name_words(name: Column) -> Column:
    """Tokenize a name into lowercase alphanumeric words."""
    return regexp_extract_all(lower(name), lit(r"[\p{L}\p{N}]+"), 0)


def name_stem(name: Column) -> Column:
    """The name's words run together, without a legal form at the end: `Alpha Capital, L.P.` gives `alphacapital`.

    Only whole words make a legal form, so `Omega Zinc` keeps its ending.
    """
    suffix_pattern = "|".join(" ?".join(form) for form in LEGAL_FORMS)
    return replace(
        regexp_replace(
            array_join(name_words(name), " "), rf" (?:{suffix_pattern})\z", ""
        ),
        lit(" "),
    )
