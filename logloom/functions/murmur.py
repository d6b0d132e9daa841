"""The 32-bit murmur2 hash, by which message producers place keys on partitions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 0x9747B28C
MULTIPLIER = 0x5BD1E995
LOW_32_BITS = 0xFFFFFFFF


def _times(value: Column) -> Column:
    return (value * F.lit(MULTIPLIER)).bitwiseAND(F.lit(LOW_32_BITS))


def _fold(value: Column, bits: int) -> Column:
    """The value combined with its own upper bits."""
    return value.bitwiseXOR(F.shiftrightunsigned(value, bits))


def _number(digits: Column) -> Column:
    """Hex digits of at most four bytes, lowest byte first, as a number."""
    pairs = [F.substring(digits, start, 2) for start in (7, 5, 3, 1)]
    return F.conv(F.concat(*pairs), 16, 10).cast("long")


def murmur2(key: Column) -> Column:
    """The hash of a binary column as a long from 0 to 2^32 - 1; null for null.

    All steps run on 64-bit numbers cut back to 32 bits, so no product overflows.
    """
    size = F.octet_length(key)
    digits = F.hex(key)
    words = F.when(size >= 4, F.sequence(F.lit(0), F.floor(size / 4).cast("int") - 1)).otherwise(F.array().cast("array<int>"))

    def mix(state: Column, word: Column) -> Column:
        value = _number(F.substring(digits, word * 8 + 1, F.lit(8)))
        return _times(state).bitwiseXOR(_times(_fold(_times(value), 24)))

    state = F.aggregate(words, F.lit(SEED).bitwiseXOR(size.cast("long")), mix)
    rest = F.substring(digits, (size - size % 4) * 2 + 1, F.lit(8))
    state = F.when(size % 4 > 0, _times(state.bitwiseXOR(_number(rest)))).otherwise(state)
    return _fold(_times(_fold(state, 13)), 15)
