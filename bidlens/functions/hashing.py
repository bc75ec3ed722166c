"""Deterministic hashes and pseudorandom numbers that depend only on a seed and a row's values.

Unlike ``rand``, they are stable across partitioning, row order and task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidlens.functions.columns import quoted, text_literal

_FRACTION_BITS = 53


def seeded_hash(columns: Sequence[str], seed: int, namespace: str) -> Column:
    """Return a 64-bit hash of ``columns``. Hashes in different namespaces are independent.

    Spark's hash skips nulls, so null flags keep (null, 1) and (1, null) from colliding.
    Hashing a single struct keeps the generated methods short enough for the JVM to compile.
    """
    values = ", ".join(f"{quoted(name)}, isnull({quoted(name)})" for name in columns)
    return F.expr(f"xxhash64({text_literal(f'{namespace}:{seed}')}, struct({values}))")


def fingerprint(columns: Sequence[str], aliases: tuple[str, str]) -> list[Column]:
    """Return a 128-bit hash of ``columns`` as two 64-bit columns named by ``aliases``.

    The probability of any collision among a trillion distinct rows is about 10^-15.
    """
    return [
        seeded_hash(columns, seed, "identity").alias(name)
        for seed, name in enumerate(aliases)
    ]


def deterministic_uniform(columns: Sequence[str], seed: int, namespace: str) -> Column:
    """Return a deterministic uniform value in [0, 1). Nulls are hashed like any other value."""
    bits = F.shiftrightunsigned(
        seeded_hash(columns, seed, namespace), 64 - _FRACTION_BITS
    )
    return bits / float(2**_FRACTION_BITS)
