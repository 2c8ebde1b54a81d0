"""Bitmaps for sets of integers, such as days, with 64 values per row.

Each integer maps to one bit in one block's mask. `bit_or` merges masks in a plain
hash aggregate, so a dense range of days is shuffled as one row instead of 64.
"""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, greatest, lit, pmod, shiftright

BLOCK_BITS = 6
BLOCK_SIZE = 1 << BLOCK_BITS


def block_index(number: Column) -> Column:
    """Return the index of the block containing `number`."""
    return shiftright(number, BLOCK_BITS)


def bit_mask(number: Column) -> Column:
    """Return a mask with only the bit for `number` set, relative to its block."""
    return call_function(
        "shiftleft", lit(1).cast("long"), pmod(number, lit(BLOCK_SIZE)).cast("int")
    )


def range_mask(block: Column, start: Column, end: Column) -> Column:
    """Return the block's mask for the range `start` to `end`, inclusive. The block must overlap the range."""
    all_ones = lit(-1).cast("long")
    trailing_zeros = greatest(start - block * BLOCK_SIZE, lit(0))
    leading_zeros = greatest((block + 1) * BLOCK_SIZE - 1 - end, lit(0))
    return call_function("shiftleft", all_ones, trailing_zeros).bitwiseAND(
        call_function("shiftrightunsigned", all_ones, leading_zeros)
    )
