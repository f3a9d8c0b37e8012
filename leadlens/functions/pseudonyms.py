"""Keyed pseudonymisation of identifiers that must not leave the warehouse."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from leadlens.functions import ColumnOrName, column
from leadlens.session import create_local_df

# HMAC constants for SHA-256, from RFC 2104.
BLOCK_BYTES = 64
INNER_PAD = 0x36
OUTER_PAD = 0x5C


def pseudonymise(
    spark: SparkSession, identifier: ColumnOrName, key: str | None
) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of an identifier, computed with Spark's built-in `sha2`.

    The key is passed through a scalar subquery because a literal would be exposed in query plans and event logs.
    """
    if not key:
        raise ValueError("a pseudonym needs a secret key")
    key_bytes = key.encode()
    if len(key_bytes) > BLOCK_BYTES:
        key_bytes = hashlib.sha256(key_bytes).digest()
    padded_keys = [
        bytes(byte ^ pad for byte in key_bytes.ljust(BLOCK_BYTES, b"\0"))
        for pad in (INNER_PAD, OUTER_PAD)
    ]
    key_struct = (
        create_local_df(spark, [padded_keys], "inner binary, outer binary")
        .select(F.struct("inner", "outer"))
        .scalar()
    )
    inner_hash = F.sha2(
        F.concat(key_struct["inner"], column(identifier).cast("string").cast("binary")),
        256,
    )
    return F.sha2(F.concat(key_struct["outer"], F.unhex(inner_hash)), 256)
