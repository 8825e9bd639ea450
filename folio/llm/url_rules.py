"""Allowing or blocking pages by URL, with listed rules and mined token combinations.

A list of rules, each a host and a path prefix, settles the URLs that it covers.
Those URLs then serve as labelled examples: frequent-pattern mining finds
combinations of URL tokens that go along with one verdict, and the combinations
that are frequent and reliable enough judge the URLs that no listed rule covers.

Mining runs on Spark over every covered URL. Tokens that occur in exactly the same URLs are
mined as one, since each of their many combinations would say the same; any of them then stands for all.
A combination must be in a fixed share of the URLs, so the size of the mined rules does not
grow with the table. They are sent to every task, where an index from a rule's
rarest token to the rule finds the few that can match. A URL without any
matching combination is allowed. URLs are judged row by row: a null URL, or one
without ``://``, has an empty host and path and is allowed.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class ListedRule:
    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host with A-Z in lower case, and the path up to the query or fragment."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    host = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def listed_rule(host: Column, path: Column, rules: list[ListedRule]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that covers a URL; null where none does."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):  # a later, longer one replaces it
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name = F.when(fits, F.lit(rule.name)).otherwise(name)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return name, verdict


def url_tokens(host: str, path: str) -> list[str]:
    """Distinct tokens of a URL: its host's labels, its first folder, and the words after that.

    No token follows from another one, which would multiply the combinations to mine.
    """
    parts = [x for x in path.split("/") if x]
    tokens = {f"host:{x}" for x in host.split(".") if x} | {f"first:{x}" for x in parts[:-1][:1]}
    for part in parts[1:] if len(parts) > 1 else parts:
        tokens |= {f"path:{w}" for w in re.split(r"[\W_]+", part) if w and not w.isdigit()}
    return sorted(tokens)


@dataclass(frozen=True)
class MinedRule:
    tokens: frozenset
    verdict: str
    confidence: float
    support: float


def tokens_alike(labelled: DataFrame, least: float) -> dict[str, str]:
    """For every token in at least ``least`` rows, one that stands for all tokens in the same rows."""
    numbered = labelled.withColumn("row", F.monotonically_increasing_id())
    same = numbered.select("row", F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("row").cast("decimal(38,0)")).alias("sum"), F.bit_xor(F.xxhash64(F.lit(1), "row")).alias("xor")
    )
    first: dict[tuple, str] = {}
    found = same.where(F.col("n") >= least).orderBy("token").collect()  # few, as each is in many rows
    return {r.token: first.setdefault((r.n, r.sum, r.xor), r.token) for r in found}


def mine_rules(labelled: DataFrame, min_support: float = 0.002, min_confidence: float = 0.8) -> tuple[list[MinedRule], dict[str, str]]:
    """Combinations of up to three tokens that imply a verdict, from rows of ``tokens`` and ``verdict``,
    and the tokens that stand for others in them.

    A combination must be in ``min_support`` of the rows and carry its verdict in ``min_confidence`` of
    those, with one row more on either side, so that one or two rows prove nothing. One that a
    shorter combination with the same verdict already implies as reliably is left out.
    """
    n = labelled.count()
    if not n:
        return [], {}
    alike = tokens_alike(labelled, min_support * n)
    marks = {f"verdict:{v}": v for v in (ALLOW, BLOCK)}

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            items = [[*{alike[t] for t in tokens if t in alike}, f"verdict:{v}"] for tokens, v in zip(b["tokens"].to_pylist(), b["verdict"].to_pylist())]
            yield pa.record_batch([pa.array(items, pa.list_(pa.string()))], names=["items"])

    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(labelled.mapInArrow(merge, "items array<string>"))
    said = F.round(F.col("support") * n)
    sure = (said + 1) / (F.round(said / F.col("confidence")) + 2)
    rules = model.associationRules.where(F.element_at("consequent", 1).isin(*marks)).where(F.size("antecedent") <= 3).where(sure >= min_confidence)
    rules = rules.select(F.array_sort("antecedent").alias("tokens"), F.element_at("consequent", 1).alias("mark"), "confidence", "support")
    parts = F.flatten(F.transform("tokens", lambda x: F.array(F.array(x), F.filter("tokens", lambda y: y != x))))
    parts = F.filter(parts, lambda part: (F.size(part) > 0) & (F.size(part) < F.size("tokens")))
    shorter = rules.select(F.col("tokens").alias("part"), "mark", F.col("confidence").alias("as reliable"))
    implied = rules.withColumn("part", F.explode(parts)).join(shorter, ["part", "mark"]).where("`as reliable` >= confidence").select("tokens", "mark")
    kept = rules.join(implied, ["tokens", "mark"], "left_anti").collect()
    return [MinedRule(frozenset(r.tokens), marks[r.mark], r.confidence, r.support) for r in kept], alike


class RuleIndex:
    """Finds the mined rules whose tokens a URL has, through each rule's rarest token."""

    def __init__(self, rules: list[MinedRule], alike: dict[str, str]):
        self.alike = alike
        uses = Counter(t for r in rules for t in r.tokens)
        self.by_token: dict[str, list[MinedRule]] = defaultdict(list)
        for r in rules:
            self.by_token[min(r.tokens, key=lambda t: (uses[t], t))].append(r)

    def verdict(self, tokens: list[str]) -> str:
        have = {self.alike[t] for t in tokens if t in self.alike}
        fits = [r for t in have for r in self.by_token.get(t, ()) if r.tokens <= have]
        best = max(fits, key=lambda r: (r.confidence, len(r.tokens), r.support, r.verdict), default=None)
        return best.verdict if best else ALLOW


def judge_urls(pages: DataFrame, rules: list[ListedRule], url: str = "url", **mining) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row; equal names are replaced."""
    added = ["host", "path", "rule", "verdict"]
    own = [c for c in pages.columns if c.lower() not in added]
    host, path = host_and_path(F.col(f"`{url}`"))
    rows = pages.select(*[F.col(f"`{c}`") for c in own], host.alias("host"), path.alias("path"))
    name, verdict = listed_rule(F.col("host"), F.col("path"), rules)
    rows = rows.select("*", name.alias("rule"), verdict.alias("verdict"))

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            tokens = [url_tokens(h, p) for h, p in zip(b["host"].to_pylist(), b["path"].to_pylist())]
            yield pa.record_batch([pa.array(tokens, pa.list_(pa.string())), b["verdict"]], names=["tokens", "verdict"])

    covered = rows.where("verdict IS NOT NULL").select("host", "path", "verdict")
    labelled = covered.mapInArrow(tokenise, "tokens array<string>, verdict string").persist(StorageLevel.MEMORY_AND_DISK)
    mined = mine_rules(labelled, **mining)  # rules, and tokens that stand for others
    labelled.unpersist()
    index = pages.sparkSession.sparkContext.broadcast(RuleIndex(*mined))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            known = b["verdict"].to_pylist()
            verdicts = [
                v or index.value.verdict(url_tokens(h, p))
                for v, h, p in zip(known, b["host"].to_pylist(), b["path"].to_pylist())
            ]
            yield pa.record_batch([*b.columns[:-1], pa.array(verdicts, pa.string())], names=b.schema.names)

    return rows.mapInArrow(judge, rows.schema)
