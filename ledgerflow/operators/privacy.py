"""Pseudonyms that let tables be shared without telling who the persons are."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.keys import is_valid_key, reservation_id
from ledgerflow.operators.reservations import CANCEL, RESERVE, distinct_requests


def pseudonym(key: Column, secret: bytes) -> Column:
    """A keyed hash (HMAC-SHA-256) of each valid person key, NULL for others.

    Without the secret it can't be worked out, not even by trying all keys. The secret travels inside a
    Python function, so it is in no query plan or event log as text.
    """
    @F.pandas_udf("string")
    def named(keys: pd.Series) -> pd.Series:
        return keys.map(lambda k: hmac.new(secret, k.encode(), hashlib.sha256).hexdigest(), na_action="ignore")

    return named(F.when(is_valid_key(key), key))


def shareable_requests(requests: DataFrame, secret: bytes) -> DataFrame:
    """``seq, pool_id, op, person, target_seq, ts``: requests without keys and reservation ids.

    ``target_seq`` is the reserve request whose id a cancel names in the same pool, granted or not.
    """
    requests = distinct_requests(requests)
    issued = requests.where(F.col("op") == RESERVE).select(
        F.col("pool_id").alias("_pool"), F.col("seq").alias("target_seq"), reservation_id(F.col("pool_id"), F.col("seq")).alias("_id"))
    names = (F.col("op") == CANCEL) & (F.col("pool_id") == F.col("_pool")) & (F.col("idr") == F.col("_id"))
    return requests.join(issued, names, "left").select(
        "seq", "pool_id", "op", pseudonym(F.col("key"), secret).alias("person"), "target_seq", "ts")


def shareable_reservations(active: DataFrame, secret: bytes) -> DataFrame:
    """``pool_id, person, created_at``: held reservations under the same pseudonyms."""
    return active.select("pool_id", pseudonym(F.col("key"), secret).alias("person"), "created_at")
