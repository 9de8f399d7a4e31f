"""Which page addresses to allow: a short list of rules, and a model for all others.

The model is a logistic regression on hashed character n-grams of host and
path.  It learns from a small table of labelled addresses, so it picks up the
habits of a list that no rule spells out, such as words in host names.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm import text_bytes
from reelrank.llm.shingles import mix

GRAMS = (3, 4, 5)
FEATURE_BITS = 18
#: The model is fitted on at most so many labelled addresses, chosen by their hash.
MOST_LABELLED = 10_000
ROUNDS = 60
STEP = 0.5
SHRINK = 1e-4


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, where the path begins with ``path``."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of an address; both empty if it is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), ascii_uppercase, ascii_lowercase), F.regexp_extract(url, parts, 2)


def by_rule(url: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``allow``; null if none does."""
    host, path = host_and_path(url)
    found = F.lit(None).cast("struct<rule:string,allow:boolean>")
    for rule in sorted(rules, key=lambda rule: len(rule.name)):
        named = F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.allow).alias("allow"))
        found = F.when(rule.fits(host, path), named).otherwise(found)
    return found


def _features(hosts: pd.Series, paths: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The features of all addresses in a row, and where each one's begin; each address has one at least."""
    # The line feeds mark the ends of host and path, so grams know them.
    data, begin = text_bytes.flat(pa.array("\n" + hosts.fillna("") + "\n\n" + paths.fillna("") + "\n", pa.string()))
    owner = np.repeat(np.arange(len(hosts)), np.diff(begin))
    features, owners = [], []
    for n in GRAMS:
        gram = np.full(max(0, len(data) - n + 1), n, np.uint64)
        for k in range(n):
            gram = gram * np.uint64(257) + data[k : k + len(gram)]
        inside = owner[: len(gram)] == owner[n - 1 :]
        features.append((mix(gram) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)[inside])
        owners.append(owner[: len(gram)][inside])
    order = np.argsort(np.concatenate(owners), kind="stable")
    return np.concatenate(features)[order], np.searchsorted(np.concatenate(owners)[order], np.arange(len(hosts)))


def _scores(weights: np.ndarray, features: np.ndarray, begin: np.ndarray) -> np.ndarray:
    counts = np.diff(np.append(begin, len(features)))
    return weights[-1] + np.add.reduceat(weights[features], begin) / np.sqrt(counts)


def fit(labelled: DataFrame, host: str = "host", path: str = "path", allow: str = "allow") -> np.ndarray:
    """Weights of the model, the last one being the constant.

    Uses ``MOST_LABELLED`` different rows of ``labelled`` at most.  Rows
    without label are left out.  Without any rows, all weights are 0 and every address is
    allowed.
    """
    rows = labelled.select(F.col(host).alias("host"), F.col(path).alias("path"), F.col(allow).alias("allow")).dropna(subset=["allow"]).distinct()
    chosen = rows.orderBy(F.xxhash64("host", "path"), "host", "path").limit(MOST_LABELLED).toPandas()
    weights = np.zeros((1 << FEATURE_BITS) + 1)
    if chosen.empty:
        return weights
    features, begin = _features(chosen["host"], chosen["path"])
    counts = np.diff(np.append(begin, len(features)))
    blocked = ~chosen["allow"].to_numpy(bool)
    # Both answers weigh the same, however rare one is.
    share = np.where(blocked, 0.5 / max(1, blocked.sum()), 0.5 / max(1, (~blocked).sum()))
    past = np.full(len(weights), 1e-12)
    for _ in range(ROUNDS):
        error = share * (1 / (1 + np.exp(-_scores(weights, features, begin))) - blocked)
        slope = np.append(np.bincount(features, np.repeat(error / np.sqrt(counts), counts), 1 << FEATURE_BITS), error.sum())
        slope += SHRINK * weights
        past += slope**2
        weights -= STEP * slope / np.sqrt(past)
    return weights


def model_blocks(weights: np.ndarray, host: Column, path: Column) -> Column:
    """Whether the model blocks an address."""

    @F.pandas_udf("boolean")
    def blocks(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        if hosts.empty:
            return pd.Series([], dtype=bool)
        return pd.Series(_scores(weights, *_features(hosts, paths)) > 0)

    return blocks(host, path)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], labelled: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` (allow or block).

    ``labelled`` has ``host``, ``path`` and ``allow``.  Columns of these names
    in ``pages`` are replaced.  A null address has an empty host and path and
    is judged by the model like any other.
    """
    host, path = host_and_path(F.col(url))
    found = pages.withColumns({"__rule": by_rule(F.col(url), rules), "__host": host, "__path": path})
    blocked = model_blocks(fit(labelled), F.col("__host"), F.col("__path"))
    allow = F.coalesce("__rule.allow", ~F.col("__blocked"))
    return (
        found.withColumn("__blocked", blocked)
        .withColumns({"host": F.col("__host"), "path": F.col("__path"), "rule": F.col("__rule.rule"), "verdict": F.when(allow, "allow").otherwise("block")})
        .drop("__rule", "__host", "__path", "__blocked")
    )
