"""Seeded pseudo-random numbers derived from row identity.

``u(salt, id)`` is the first 8 hex digits of ``md5(seed:salt:id)`` read as an integer
and divided by 2^32, a number in [0, 1).  Because it depends only on the row's id it
gives the same draw under any partitioning, task retry or executor loss, which a
stateful generator cannot promise on a cluster.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(salt: str | Column, id_col: str | Column, seed: int = 42) -> Column:
    salt_c = F.lit(salt) if isinstance(salt, str) else salt
    id_c = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{seed}:"), salt_c, F.lit(":"), id_c.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def normal(salt: str, id_col: str | Column, seed: int = 42) -> Column:
    """Standard normal draw by the Box-Muller transform of two independent uniforms."""
    u1 = uniform(F.lit(salt + ":n1"), id_col, seed)
    u2 = uniform(F.lit(salt + ":n2"), id_col, seed)
    u1 = F.greatest(u1, F.lit(1.0 / 4294967296.0))
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(6.283185307179586) * u2)


def uniforms(row_hash: np.ndarray, n: int, salt: int = 0) -> np.ndarray:
    """``n`` uniform draws in (0, 1) for each 64-bit row hash, by a multiply-and-shift mix of hash and place."""
    with np.errstate(over="ignore"):
        x = row_hash.view(np.uint64)[:, None] + (np.arange(n, dtype=np.uint64) + np.uint64(1 + salt * n)) * np.uint64(0x9E3779B97F4A7C15)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / 2.0**53 + 2.0**-54


def normals(row_hash: np.ndarray, n: int) -> np.ndarray:
    """``n`` standard normal draws for each row hash, by the Box-Muller transform."""
    return np.sqrt(-2 * np.log(uniforms(row_hash, n, 1))) * np.cos(2 * np.pi * uniforms(row_hash, n, 2))


def poisson_counts(row_hash: np.ndarray, n: int) -> np.ndarray:
    """``n`` Poisson draws of mean 1 for each row hash."""
    reached = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(19)])
    return np.searchsorted(reached, uniforms(row_hash, n)).astype(float)
