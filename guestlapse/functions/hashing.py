"""Seeded, partitioning-independent random draws and stable ids from column hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A draw in [0, 1) fixed by seed, purpose and key, independent of row order."""
    h = F.xxhash64(F.lit(seed), F.lit(purpose), *keys)
    return F.shiftright(h, 11).bitwiseAND((1 << 53) - 1).cast("double") / F.lit(_TWO_POW_53)


def uuid_from(*parts: Column | str) -> Column:
    """A UUID-shaped id (8-4-4-4-12 lower-case hex) from the MD5 of the given parts; null differs from any text."""
    texts = [(F.col(p) if isinstance(p, str) else p).cast("string") for p in parts]
    h = F.md5(F.concat_ws("\u0001", *[F.coalesce(t, F.lit("\u0000")) for t in texts]))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )
