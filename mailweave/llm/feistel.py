"""A keyed permutation of short symbol sequences, implemented as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailweave.llm.columns import let

ROUNDS = 10


def permute(
    symbols: Column, radices: Column, key: Column, reverse: bool = False
) -> Column:
    """Apply a keyed bijection to the `symbols` array, keeping each symbol below its radix.

    Uses an alternating Feistel network with symbol-wise addition, as in Bellare, Rogaway and
    Spies, "The FFX Mode of Operation for Format-Preserving Encryption" (2010). The halves are the
    even and odd positions. Each round shifts one half by a hash of `key` and the other half, so
    `reverse` can invert the permutation by undoing the rounds in reverse order.
    """
    round_numbers = F.sequence(F.lit(1), F.lit(ROUNDS))
    sign = -1 if reverse else 1

    def run_rounds(radices: Column) -> Column:
        def apply_round(state: Column, round_number: Column) -> Column:
            def is_fixed(position: Column) -> Column:
                return (position + round_number) % 2 == 0

            def shift_symbol(
                digest: Column, symbol: Column, position: Column
            ) -> Column:
                shift_hex = F.substring(
                    F.sha2(F.concat_ws(":", digest, position), 256), 1, 12
                )
                shifted = F.pmod(
                    symbol + sign * F.conv(shift_hex, 16, 10).cast("bigint"),
                    radices[position],
                )
                return F.when(is_fixed(position), symbol).otherwise(shifted.cast("int"))

            fixed_half = F.filter(state, lambda _, position: is_fixed(position)).cast(
                "array<string>"
            )
            return let(
                F.sha2(
                    F.concat_ws(":", key, round_number, F.size(state), fixed_half), 384
                ),
                lambda digest: F.transform(
                    state, lambda s, position: shift_symbol(digest, s, position)
                ),
            )

        return F.aggregate(
            F.reverse(round_numbers) if reverse else round_numbers, symbols, apply_round
        )

    return let(radices, run_rounds)
