"""Person keys and reservation ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly eleven ASCII digits. ``\z`` is the true end of input: with ``$`` a key followed by a
# newline would pass, and ``[0-9]`` (not ``\d``) keeps other Unicode digits out.
ELEVEN_DIGITS = r"^[0-9]{11}\z"


def is_valid_key(col: Column, pattern: str = ELEVEN_DIGITS) -> Column:
    """True when the key matches ``pattern``; NULL and the empty string are invalid."""
    return F.coalesce(col.rlike(pattern), F.lit(False))


def reservation_id(pool_id: Column, seq: Column, salt: str | None = None) -> Column:
    """Id of the reservation granted to request ``seq`` in ``pool_id``.

    The upper-case hex MD5 of ``'<pool_id>:<seq>'``: 32 characters like a generated GUID, but a
    pure function of the request, so a retried task or a replayed stream issues the same id.
    ``salt`` is appended to the hashed text to make ids unguessable where that matters.
    """
    parts = [pool_id.cast("string"), F.lit(":"), seq.cast("string")]
    if salt:
        parts += [F.lit(":"), F.lit(salt)]
    return F.upper(F.md5(F.concat(*parts)))


def reservation_id_text(pool_id: int, seq: int, salt: str | None = None) -> str:
    """The same id computed in Python, for code that runs inside pandas tasks."""
    import hashlib

    text = f"{pool_id}:{seq}" + (f":{salt}" if salt else "")
    return hashlib.md5(text.encode("utf-8")).hexdigest().upper()
