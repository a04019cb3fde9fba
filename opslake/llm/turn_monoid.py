"""Composable polynomial rolling hashes for sequences of conversation turns.

A fingerprint is a struct containing the sequence ``length`` and, for each *lane* (an independent
hash), ``sum(hash(turn i) * base ** i)`` modulo a prime. Fingerprints form a monoid under
concatenation: multiply the right operand by ``base ** len(left)`` and add it to the left. A spliced
sequence's fingerprint can therefore be derived from its parts without concatenating or rehashing
any text.
"""

from __future__ import annotations

import json
import random
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftright, struct, xxhash64

from opslake.operators.skew import json_literal

# Both the product of two residues and the sum of four billion residues fit in 64 bits.
PRIME = 2**31 - 1


class TurnMonoid:
    """Builds column expressions for fingerprints with ``lanes`` residues each."""

    def __init__(self, lanes: int, prime: int = PRIME):
        self.prime = prime
        self.names = [f"lane_{lane}" for lane in range(lanes)]
        self._bases = [random.Random(lane).randrange(2, prime) for lane in range(lanes)]

    def hashes(self, *fields: Column) -> list[Column]:
        """Hash a single turn into one residue per lane."""
        return [self._reduced(xxhash64(lit(name), *fields)) for name in self.names]

    def shifted(self, residues: Iterable[Column], offset: Column) -> list[Column]:
        """Return the residues of a sequence shifted by ``offset``, which may be negative."""
        exponent = pmod(offset, lit(self.prime - 1)).cast("int")
        shifted_residues = []
        for residue, base in zip(residues, self._bases):
            for shift in range(0, self.prime.bit_length(), 8):
                powers = [pow(base, digit << shift, self.prime) for digit in range(256)]
                power_table = json_literal(json.dumps(powers), "array<long>")
                residue = (
                    residue
                    * power_table[shiftright(exponent, shift) % 256]
                    % self.prime
                )
            shifted_residues.append(residue)
        return shifted_residues

    def fingerprint(self, length: Column, sums: Sequence[Column]) -> Column:
        """Build a sequence's fingerprint from the sums of its turns' shifted residues."""
        lanes = (
            self._reduced(total).alias(name) for total, name in zip(sums, self.names)
        )
        return struct(length.cast("long").alias("length"), *lanes)

    def identity(self) -> Column:
        """Return the fingerprint of the empty sequence."""
        return self.fingerprint(lit(0), [lit(0)] * len(self.names))

    def spliced(
        self, new_prefix: Column, sequence: Column, old_prefix: Column
    ) -> Column:
        """Return the fingerprint of ``sequence`` with ``old_prefix`` replaced by ``new_prefix``."""
        offset = new_prefix["length"] - old_prefix["length"]
        suffix = self.shifted(
            (sequence[name] - old_prefix[name] for name in self.names), offset
        )
        sums = [new_prefix[name] + residue for name, residue in zip(self.names, suffix)]
        return self.fingerprint(sequence["length"] + offset, sums)

    def _reduced(self, value: Column) -> Column:
        return pmod(value.cast("long"), lit(self.prime))
