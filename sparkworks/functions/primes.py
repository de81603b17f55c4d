"""Prime factorisation of a column of 64-bit integers, one Arrow batch at a time.

Small factors are removed for the whole batch at once with NumPy (trial
division by the primes below ``SIEVE_LIMIT``); a cofactor left above
``SIEVE_LIMIT ** 2`` is split with Miller-Rabin and Pollard's rho.
"""

from __future__ import annotations

import math
import random
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

SIEVE_LIMIT = 1 << 17


def _primes_below(limit: int) -> np.ndarray:
    sieve = np.ones(limit, dtype=bool)
    sieve[:2] = False
    for p in range(2, int(limit ** 0.5) + 1):
        if sieve[p]:
            sieve[p * p::p] = False
    return np.flatnonzero(sieve).astype(np.int64)


_PRIMES = _primes_below(SIEVE_LIMIT)
# Witnesses that make Miller-Rabin exact for every 64-bit integer.
_WITNESSES = (2, 3, 5, 7, 11, 13, 17, 19, 23, 29, 31, 37)


def _is_prime(n: int) -> bool:
    if n < 2:
        return False
    for p in _WITNESSES:
        if n % p == 0:
            return n == p
    d, s = n - 1, 0
    while d % 2 == 0:
        d //= 2
        s += 1
    for a in _WITNESSES:
        x = pow(a, d, n)
        if x in (1, n - 1):
            continue
        for _ in range(s - 1):
            x = x * x % n
            if x == n - 1:
                break
        else:
            return False
    return True


def _split(n: int) -> int:
    """A non-trivial factor of composite ``n`` (Pollard's rho, Brent's variant)."""
    rng = random.Random(n)
    while True:
        y, c, m = rng.randrange(1, n), rng.randrange(1, n), 128
        g = r = q = 1
        x = ys = y
        while g == 1:
            x = y
            for _ in range(r):
                y = (y * y + c) % n
            k = 0
            while k < r and g == 1:
                ys = y
                for _ in range(min(m, r - k)):
                    y = (y * y + c) % n
                    q = q * abs(x - y) % n
                g = math.gcd(q, n)
                k += m
            r *= 2
        if g == n:
            g = 1
            while g == 1:
                ys = (ys * ys + c) % n
                g = math.gcd(abs(x - ys), n)
        if g != n:
            return g


def _large_factors(n: int) -> list[int]:
    if n == 1:
        return []
    if _is_prime(n):
        return [n]
    d = _split(n)
    return _large_factors(d) + _large_factors(n // d)


def factorise(values: pd.Series) -> pd.Series:
    """Ascending prime factors, with multiplicity, of each value; [] below 2 or null."""
    mask = values.notna().to_numpy() & (values.fillna(0).to_numpy() >= 2)
    rem = values.fillna(0).to_numpy(dtype=np.int64).copy()
    found: list[list[int]] = [[] for _ in range(len(values))]
    live = np.flatnonzero(mask)
    for p in _PRIMES:
        if live.size == 0:
            break
        p = int(p)
        hit = live[rem[live] % p == 0]
        while hit.size:
            for i in hit:
                found[i].append(p)
            rem[hit] //= p
            hit = hit[rem[hit] % p == 0]
        live = live[rem[live] >= p * p]
    for i in np.flatnonzero(mask):
        r = int(rem[i])
        if r > 1:
            found[i].extend(sorted(_large_factors(r)) if r >= SIEVE_LIMIT * SIEVE_LIMIT else [r])
    return pd.Series([f if m else [] for f, m in zip(found, mask)])


# Ship this module's code with the function, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

prime_factors_udf = F.pandas_udf(factorise, ArrayType(LongType()))


def prime_factors(col: Column) -> Column:
    """Array of the ascending prime factors of a bigint column (Arrow-batched)."""
    return prime_factors_udf(col)
