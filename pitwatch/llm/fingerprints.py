"""Document fingerprints from prefix hashes.

The polynomial hash of every prefix of a text, kept as a modular array, gives the
hash of any span by one subtraction. Two texts' longest common extension is then
found by binary search. A fingerprint keeps such hashes at growing distances from
both ends, so two fingerprints show how much of their beginnings and ends agree.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

#: Two primes below 2**31 and the bases of the polynomials; products stay below 2**63.
PRIMES = (2147483629, 2147483587)
BASES = (911382323, 972663749)
#: Distances from an end at which a fingerprint keeps a hash: every STEP, then each about GROWTH times the last.
STEP, GROWTH = 2, 1.06


class PrefixHashes:
    """Hashes of all prefixes of one text (code points), for one prime each."""

    _powers: dict[tuple[int, int], np.ndarray] = {}

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64) + 1
        self.n = len(codes)
        self.sums = [np.concatenate([[0], np.cumsum(codes * self.powers(b, p, self.n) % p) % p]) for b, p in zip(BASES, PRIMES)]

    @classmethod
    def powers(cls, base: int, prime: int, n: int) -> np.ndarray:
        """The first ``n`` powers of a base, extended by doubling."""
        have = cls._powers.get((base, prime), np.ones(1, np.int64))
        while len(have) < n:
            have = np.concatenate([have, have * pow(base, len(have), prime) % prime])
        cls._powers[base, prime] = have
        return have[:n]

    def span(self, start: int, end: int) -> tuple[int, ...]:
        """The hash of text[start:end], independent of where it stands."""
        return tuple(int(s[end] - s[start]) * pow(b, -start, p) % p for s, b, p in zip(self.sums, BASES, PRIMES))

    def endings(self, lengths: np.ndarray) -> np.ndarray:
        """For the first prime, the ``span`` hashes of the last ``lengths`` characters."""
        [base, prime], sums = (BASES[0], PRIMES[0]), self.sums[0]
        back = self.powers(pow(base, -1, prime), prime, self.n + 1)
        return (sums[self.n] - sums[self.n - lengths]) % prime * back[self.n - lengths] % prime


def common_extension(a: PrefixHashes, i: int, b: PrefixHashes, j: int) -> int:
    """How many characters from ``i`` in one text and ``j`` in the other agree."""
    return bisect_left(range(1, min(a.n - i, b.n - j) + 1), True, key=lambda n: a.span(i, i + n) != b.span(j, j + n))


def distances(n: int) -> list[int]:
    """Where a text of ``n`` characters is sampled from either end."""
    found, at = [], STEP
    while at < n:
        found.append(at)
        at = max(at + STEP, int(at * GROWTH))
    return found


def fingerprint(text: str | None) -> str:
    """Length, hash of the whole text, then hashes from the start and from the end; a null text counts as empty."""
    hashes = PrefixHashes(text or "")
    at = np.array(distances(hashes.n), np.int64)
    whole = "".join(f"{x:08x}" for x in hashes.span(0, hashes.n))
    return ":".join([f"{hashes.n:x}", whole, *(x.astype(">u4").tobytes().hex() for x in (hashes.sums[0][at], hashes.endings(at)))])


def likeness(a: str, b: str) -> float:
    """The share of the longer text that lies in a beginning or an end both texts have, 0 to 1.

    Equal texts give 1. The share is rounded down to the sampled distances.
    """
    if a == b:
        return 1.0
    (n, _, *ends), (m, _, *others) = a.split(":"), b.split(":")
    n, m = int(n, 16), int(m, 16)
    at, shared = distances(min(n, m)), 0
    for x, y in zip(ends, others):
        same = bisect_left(range(len(at)), True, key=lambda i: x[8 * i:8 * i + 8] != y[8 * i:8 * i + 8])
        shared += at[same - 1] if same else 0
    return min(shared, n, m) / max(n, m)


@F.pandas_udf(StringType())
def fingerprints(text: pd.Series) -> pd.Series:
    """Column form of ``fingerprint``."""
    return pd.Series([fingerprint(x) for x in text], dtype=object)


@F.pandas_udf(DoubleType())
def likenesses(a: pd.Series, b: pd.Series) -> pd.Series:
    """Column form of ``likeness``."""
    return pd.Series([likeness(x, y) for x, y in zip(a, b)], dtype=float)
