"""Deterministic hash-based bucketing and sampling, so task retries and replays give the same results."""

from pyspark.sql import Column
from pyspark.sql.functions import conv, lit, pmod, sha2, substring, xxhash64

SHA256_HEX_DIGITS = 64
HOLDOUT_HEX_DIGITS = ["0", "1", "2"]


def hash_bucket(key: Column | str, num_buckets: Column | int) -> Column:
    """Hash a key uniformly to a bucket id in ``[0, num_buckets)``."""
    return pmod(xxhash64(key), lit(num_buckets)).cast("int")


def sha256_modulo(text: Column, modulus: int) -> Column:
    """Return the full SHA-256 digest of ``text``, as an unsigned integer, modulo ``modulus``.

    No Spark numeric type holds 256 bits, so the digest is reduced in chunks that keep each step within 63 bits.
    """
    digest = sha2(text, 256)
    chunk_size = (63 - modulus.bit_length()) // 4
    remainder = lit(0).cast("bigint")
    for start in range(0, SHA256_HEX_DIGITS, chunk_size):
        length = min(chunk_size, SHA256_HEX_DIGITS - start)
        chunk = conv(substring(digest, start + 1, length), 16, 10).cast("bigint")
        remainder = (remainder * 16**length + chunk) % modulus
    return remainder


def sha256_uint32(text: Column) -> Column:
    """Return the first 32 bits of the SHA-256 digest of ``text`` as an unsigned integer."""
    return conv(substring(sha2(text, 256), 1, 8), 16, 10).cast("bigint")


def is_held_out(key: Column) -> Column:
    """Return whether a key is in the holdout set: the 3/16 of keys used for evaluation and never for training."""
    return substring(sha2(key.cast("string"), 256), 1, 1).isin(HOLDOUT_HEX_DIGITS)
