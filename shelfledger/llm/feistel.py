"""A keyed, format-preserving permutation as a Spark expression.

A value is an array of symbols, each with its own radix. Every round shifts half of the symbols by a
keyed hash of the other half, so the rounds can be undone in reverse order. This is the alternating
Feistel network of Bellare, Rogaway and Spies, "The FFX Mode of Operation" (2010), with SHA-256 as
its round function. It is not a certified cipher.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat_ws,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

ROUNDS = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once no matter how often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


@dataclass(frozen=True)
class FeistelCipher:
    """A family of permutations derived from a secret `key`. Set `inverse` to decrypt."""

    key: str = field(repr=False)
    inverse: bool = False

    def permute(self, symbols: Column, radices: Column, tweak: Column) -> Column:
        """Map an integer array to another with the same `radices`. Each `tweak` selects a different permutation."""
        key_hash = lit(hashlib.sha256(self.key.encode()).hexdigest())
        rounds = (
            sequence(lit(ROUNDS - 1), lit(0))
            if self.inverse
            else sequence(lit(0), lit(ROUNDS - 1))
        )
        direction = -1 if self.inverse else 1

        def apply_round(state: Column, round_idx: Column, params: Column) -> Column:
            fixed_half = F.filter(state, lambda _, pos: pos % 2 != round_idx % 2).cast(
                "array<string>"
            )
            digest = sha2(
                concat_ws(
                    "|",
                    key_hash,
                    params["tweak"],
                    size(state),
                    round_idx,
                    fixed_half,
                    key_hash,
                ),
                256,
            )

            def shift_symbol(symbol: Column, pos: Column, seed: Column) -> Column:
                radix = params["radices"][pos]
                shifted = pmod(
                    symbol + direction * pmod(xxhash64(seed, pos), radix), radix
                )
                return (
                    when(pos % 2 == round_idx % 2, shifted)
                    .otherwise(symbol)
                    .cast("int")
                )

            return let(
                digest,
                lambda seed: transform(
                    state, lambda symbol, pos: shift_symbol(symbol, pos, seed)
                ),
            )

        def apply_all_rounds(params: Column) -> Column:
            return aggregate(
                rounds,
                symbols.cast("array<int>"),
                lambda state, i: apply_round(state, i, params),
            )

        return let(
            struct(radices.alias("radices"), tweak.alias("tweak")), apply_all_rounds
        )
