"""Natural-id normalisation and deterministic surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_hex_id(c: Column) -> Column:
    """Remove dashes, cut to 32 characters and right-pad with '0' to 32."""
    return F.rpad(F.substring(F.replace(c, F.lit("-"), F.lit("")), 1, 32), 32, "0")


def surrogate_uuid(entity: str | Column, natural_id: Column) -> Column:
    """A stable UUID-shaped key from the entity name and normalised natural id.

    It is a hash of its inputs, so every run, every slice of the data and every
    child table compute the same key without a lookup map or a shuffle.
    """
    ent = entity if isinstance(entity, Column) else F.lit(entity)
    h = F.md5(F.concat_ws(":", ent, natural_id))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
