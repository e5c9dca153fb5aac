"""Polynomial rolling hashes that support concatenating and splitting sequences without rehashing their items.

In each lane, a sequence's fingerprint is the sum of its item hashes times increasing powers of a base, modulo a prime
(Karp and Rabin, 1987). Paired with the sequence length, this forms a monoid: (n, x) * (m, y) = (n + m, x + base^n * y).
"""

import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MonoidHash:
    """Column expressions for fingerprints: structs with a `length` field and `lanes` hash values modulo `prime`."""

    lanes: int = 3
    prime: int = (1 << 31) - 1

    @property
    def names(self) -> list[str]:
        return [f"lane_{lane}" for lane in range(self.lanes)]

    def item(self, *columns: str) -> Column:
        """Return the fingerprint of a single item made up of `columns`. Each lane hashes them independently."""
        return self._of(
            F.lit(1), [F.xxhash64(F.lit(name), *columns) for name in self.names]
        )

    def empty(self) -> Column:
        """Return the fingerprint of the empty sequence."""
        return self._of(F.lit(0), [F.lit(0)] * self.lanes)

    def with_products(
        self, df: DataFrame, fingerprint_col: str, window: WindowSpec
    ) -> DataFrame:
        """Replace `fingerprint_col` with its exclusive (`before`) and inclusive (`through`) prefix products over `window`."""
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        row_values = [F.col(fingerprint_col)["length"], *map(F.col, self.names)]
        exclusive = [
            F.coalesce(F.sum(value).over(preceding_window), F.lit(0))
            for value in row_values
        ]
        inclusive = [total + value for total, value in zip(exclusive, row_values)]
        shifted_lanes = {
            name: self._power(name, "position")
            * F.col(fingerprint_col)[name]
            % self.prime
            for name in self.names
        }
        return (
            df.withColumn("position", exclusive[0])
            .withColumns(shifted_lanes)
            .withColumns(
                {
                    "before": self._of(exclusive[0], exclusive[1:]),
                    "through": self._of(inclusive[0], inclusive[1:]),
                }
            )
            .drop(fingerprint_col, "position", *self.names)
        )

    def shift(self, old_prefix: str, new_prefix: str) -> Column:
        """Return the per-lane multiplier that realigns a suffix when `old_prefix` is replaced by `new_prefix`."""
        length_delta = f"{new_prefix}.length - {old_prefix}.length"
        return F.struct(
            *[self._power(name, length_delta).alias(name) for name in self.names]
        )

    def spliced(
        self, sequence: str, old_prefix: str, new_prefix: str, shift: str
    ) -> Column:
        """Return the fingerprint of `sequence` with `old_prefix` replaced by `new_prefix`, given their `shift`."""
        sequence, old, new, multiplier = map(
            F.col, (sequence, old_prefix, new_prefix, shift)
        )
        sums = [
            new[name] + multiplier[name] * (sequence[name] - old[name])
            for name in self.names
        ]
        return self._of(new["length"] + sequence["length"] - old["length"], sums)

    def _power(self, lane: str, exponent: str) -> Column:
        """Raise the lane's base to any integer power modulo `prime`, using one table lookup per hexadecimal digit."""
        base = random.Random(lane).randrange(2, self.prime)
        product = "1L"
        for low_bit in range(0, self.prime.bit_length(), 4):
            table = ", ".join(
                f"{pow(base, digit << low_bit, self.prime)}L" for digit in range(16)
            )
            digit = (
                f"int(shiftright(pmod({exponent}, {self.prime - 1}), {low_bit}) & 15)"
            )
            product = f"{product} * array({table})[{digit}] % {self.prime}"
        return F.expr(product)

    def _of(self, length: Column, sums: list[Column]) -> Column:
        lanes = [
            F.pmod(total, F.lit(self.prime)).cast("int").alias(name)
            for name, total in zip(self.names, sums)
        ]
        return F.struct(length.cast("long").alias("length"), *lanes)
