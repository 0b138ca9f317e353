"""Bitmask helpers for finding runs of days or hours without exploding to a row for each."""

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, call_function, lit


def bit_mask(position: Column) -> Column:
    """Return a bigint with only the bit at the zero-based `position` set."""
    return call_function("shiftleft", lit(1).cast("bigint"), position)


def is_bit_set(bits: Column, position: Column) -> Column:
    """Check whether the bit at `position` is set."""
    return bits.bitwiseAND(bit_mask(position)) != 0


def count_unset_bits_from(bits: Column, position: Column) -> Column:
    """Count consecutive unset bits from `position` up. A higher bit must be set to end the run."""
    shifted = call_function("shiftright", bits, position)
    return bit_count(shifted.bitwiseAND(-shifted) - 1)


def is_unset_run_start(bits: Column, position: Column) -> Column:
    """Check whether the bit is unset and is either the lowest bit or follows a set bit."""
    return ~is_bit_set(bits, position) & is_bit_set(bits * 2 + 1, position)
