"""Keyed pseudonyms for addresses, as column expressions.

An IPv4 address becomes another one, number by number.  The numbers before it and the key
give each number a permutation of 0 to 255 of its own, so two addresses agree in as many leading
numbers as their pseudonyms do, and no two become the same.  Nothing is stored or
joined: every task finds the same pseudonym for the same address.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"(?:0|[1-9][0-9]?|1[0-9][0-9]|2[0-4][0-9]|25[0-5])"
IPV4 = rf"\A{_NUMBER}(?:\.{_NUMBER}){{3}}\z"
#: Half of a number changes in every round; a digest has 16 hex digits for each of four.
_ROUNDS = 4


def _keyed_digest(key: str, purpose: str, text: Column) -> Column:
    """64 hex digits; never published whole."""
    return F.sha2(F.concat(F.lit(f"{len(key)}:{key}:{purpose}:"), text).cast("binary"), 256)


def _permuted(number: Column, digest: Column) -> Column:
    """A permutation of 0 to 255 drawn from the digest: a Feistel network on two halves."""
    left, right = F.shiftright(number, 4), number.bitwiseAND(15)
    for turn in range(_ROUNDS):
        drawn = F.instr(F.lit("0123456789abcdef"), F.substring(digest, right + (turn * 16 + 1), F.lit(1))) - 1
        left, right = right, left.bitwiseXOR(drawn)
    return left * 16 + right


def pseudonym(address: str | Column, key: str) -> Column:
    """The pseudonym of an address under a secret key; null stays null.

    Text that is not an IPv4 address (four numbers from 0 to 255 without leading zeros)
    becomes ``h-`` and 40 hex digits.
    """
    address = F.col(address) if isinstance(address, str) else address

    # Null for other text, and not a branch of its own: Spark computes what an expression repeats
    # only once, but not within branches.
    ipv4 = F.when(address.rlike(IPV4), address)

    def number(place: int) -> Column:
        before = F.substring_index(ipv4, ".", place) if place else F.lit("")
        own = F.get(F.split(ipv4, r"\."), place).cast("int")
        return _permuted(own, _keyed_digest(key, f"net{place}", before)).cast("string")

    dot = F.lit(".")
    network = F.concat(number(0), dot, number(1), dot, number(2), dot, number(3))
    other = F.concat(F.lit("h-"), F.substring(_keyed_digest(key, "text", address), 1, 40))
    # Without a name of its own, the column would be called by its expression, key included.
    return F.coalesce(network, other).alias("pseudonym")
