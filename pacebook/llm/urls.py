"""Judge page addresses by rules for hosts and paths, then by a weighted vocabulary.

An Aho-Corasick automaton finds every term of the vocabulary in one pass over an address. A hit
counts only between non-alphanumeric characters, so that ``essex`` is not a hit of ``sex``. One
strict term, or several distinct soft terms, block an address.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms of which one blocks an address.
STRICT_TERMS = ("adult", "camgirls", "escort", "hentai", "milf", "nsfw", "nude", "porn", "porno", "sex", "spam", "xxx")
#: Terms of which several distinct ones block an address.
SOFT_TERMS = (
    "ads", "bet", "bets", "betting", "bonus", "casino", "cheap", "dating", "free", "gambling", "hot",
    "jackpot", "loan", "pills", "poker", "replica", "slots", "torrent", "track", "tracker", "viagra",
    "warez", "win",
)


class Rule(NamedTuple):
    """``action`` (allow or block) for ``host`` and its subdomains where paths begin with ``path``."""

    action: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), upper, lower)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _vocabulary(strict: Iterable[str], soft: Iterable[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term in soft:
        automaton.add_word(term, (term, False))
    for term in strict:
        automaton.add_word(term, (term, True))
    automaton.make_automaton()
    return automaton


def term_hits(url: Column, strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS) -> Column:
    """Struct (strict, soft): how many distinct terms of each kind stand in ``url``; null: none."""
    built: list[ahocorasick.Automaton] = []

    def hits(address: str) -> tuple[int, int]:
        found = set()
        for end, (term, is_strict) in built[0].iter(address):
            start = end - len(term)
            if not (start >= 0 and address[start].isalnum()) and not address[end + 1:end + 2].isalnum():
                found.add((term, is_strict))
        n = sum(is_strict for _, is_strict in found)
        return n, len(found) - n

    @F.pandas_udf("strict int, soft int")
    def count(urls: pd.Series) -> pd.DataFrame:
        if not built:
            built.append(_vocabulary(strict, soft))
        return pd.DataFrame([hits(u.lower()) for u in urls.fillna("")], columns=["strict", "soft"])

    return count(url)


def judged_urls(
    pages: DataFrame, *, page_id: str = "page_id", url: str = "url", rules: Sequence[Rule] = (),
    strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS, soft_limit: int = 2,
) -> DataFrame:
    """Rows (page_id, host, path, rule, verdict, n_strict, n_soft), one per row of ``pages``.

    The longest fitting rule decides; without one, the vocabulary does. A null address, or one
    without ``://``, has an empty host and path and fits no rule. Repeated rows stay repeated.
    """
    host, path = F.col("host"), F.col("path")
    fits = F.lit(None).cast("struct<rule:string,action:string>")
    for r in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = F.when(
            ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.action).alias("action")),
        ).otherwise(fits)
    blocked = (F.col("hits.strict") >= 1) | (F.col("hits.soft") >= soft_limit)
    return (
        pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"))
        .select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                term_hits(F.col("url"), strict, soft).alias("hits"))
        .withColumn("fits", fits)
        .select("page_id", "host", "path", F.col("fits.rule").alias("rule"),
                F.coalesce("fits.action", F.when(blocked, "block").otherwise("allow")).alias("verdict"),
                F.col("hits.strict").alias("n_strict"), F.col("hits.soft").alias("n_soft"))
    )
