"""Keyed pseudonymisation using HMAC-SHA256 (RFC 2104), built on Spark's ``sha2``."""

import hashlib
from functools import cached_property

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat, sha2, unhex, when

from tallylake.functions.text import ColumnOrName, to_column

_BLOCK_BYTES = 64
_INNER_PAD, _OUTER_PAD = 0x36, 0x5C


class HashKey:
    """Secret HMAC key for pseudonymisation. Equal values produce equal digests across all fields."""

    def __init__(self, secret: str | bytes):
        if not secret:
            raise ValueError("a hashing key is required")
        key_bytes = secret.encode() if isinstance(secret, str) else secret
        if len(key_bytes) > _BLOCK_BYTES:
            key_bytes = hashlib.sha256(key_bytes).digest()
        self._block = key_bytes.ljust(_BLOCK_BYTES, b"\0")

    def __repr__(self) -> str:
        return "HashKey(...)"

    def digest(self, value: ColumnOrName) -> Column:
        """Return the lower-case hex HMAC of the value cast to a string, without normalisation.

        Null stays null; ``""`` is hashed.
        """
        return hmac_with_pads(value, *self.pads)

    def digest_unless_hashed(self, text: ColumnOrName) -> Column:
        """Apply ``digest`` to stored text, leaving values that already look like a digest unchanged."""
        return when(is_digest(text), to_column(text)).otherwise(self.digest(text))

    @cached_property
    def pads(self) -> list[Column]:
        # Use scalar subqueries, because literals would expose the key in query plans and event logs.
        spark = SparkSession.active()
        pads = [
            bytes(byte ^ pad for byte in self._block)
            for pad in (_INNER_PAD, _OUTER_PAD)
        ]
        return [spark.sql("VALUES (?)", args=[pad]).scalar() for pad in pads]


def hmac_with_pads(value: ColumnOrName, inner_pad: Column, outer_pad: Column) -> Column:
    """Compute ``HashKey.digest`` with the key's ``pads`` passed as columns, as higher-order functions require."""
    inner_hash = sha2(
        concat(inner_pad, to_column(value).cast("string").cast("binary")), 256
    )
    return sha2(concat(outer_pad, unhex(inner_hash)), 256)


def is_digest(text: ColumnOrName) -> Column:
    """Check whether the text matches the digest format: 64 lower-case hex characters."""
    return to_column(text).rlike(r"\A[0-9a-f]{64}\z")
