"""Pseudorandom permutation of indexed rows without a sort: each row's new index is computed independently."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

# Two indices make the same swap decisions, and so stay the same distance apart, with probability 2 ** -SWAP_STEPS.
SWAP_STEPS = 32


def permute(index: Column, size: Column | int, key: Column) -> Column:
    """Map ``index`` through the pseudorandom permutation of 0 to ``size - 1`` seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012). Each step pairs up all indices around a pivot
    and hashes each pair to decide whether to swap it, so the result is an exact permutation for any size.
    """
    size = lit(size).cast("bigint")

    def swap_or_not(position: Column, step: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, step), size) - position, size)
        return when(
            xxhash64(key, step, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(SWAP_STEPS)), index.cast("bigint"), swap_or_not
    )
