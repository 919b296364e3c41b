"""Replacing personal data: ids by keyed tokens, addresses by their network."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BLOCK = 64   # bytes that SHA-256 takes in at a time
_NUMBER = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"


class Tokens:
    """Tokens for ids: the HMAC-SHA-256 of an id under a secret, in lower-case hex.

    Equal ids get equal tokens. Without the secret nobody can work out a known id's token, so
    tokens cannot be traced back by trying ids. The secret reaches the tasks as the result of a
    subquery, because constants would show in plans and event logs.
    """

    def __init__(self, spark: SparkSession, secret: str) -> None:
        if not secret:
            raise ValueError("an empty secret masks nothing")
        key = secret.encode()
        key = (hashlib.sha256(key).digest() if len(key) > BLOCK else key).ljust(BLOCK, b"\0")
        self.pads = spark.createDataFrame([(bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key))],
                                          "inner binary, outer binary")

    def of(self, value: Column) -> Column:
        """The token of a string; null stays null."""
        inner = F.sha2(F.concat(self.pads.select("inner").scalar(), F.encode(value, "UTF-8")), 256)
        return F.sha2(F.concat(self.pads.select("outer").scalar(), F.unhex(inner)), 256)


def ip_network(address: Column) -> Column:
    """An IPv4 address with its last number set to 0; null if the text is no such address."""
    start = F.regexp_extract(address, rf"\A((?:{_NUMBER}\.){{3}}){_NUMBER}\z", 1)
    return F.when(start != "", F.concat(start, F.lit("0")))
