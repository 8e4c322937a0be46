"""URL rules as one bit-parallel automaton.

All glob patterns are packed into 64-bit words, one bit per literal character.
A step of the Shift-And automaton advances every pattern over every URL of a
batch by one character with a few numpy operations, however many rules there
are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``verdict`` for URLs whose host and path match ``name``.

    A name with a slash, like ``example.org/es/``, fits that host, all its
    subdomains, and paths that start with its path. Any other name is a glob
    over the whole of host and path: ``*`` stands for any characters, ``?``
    for one.
    """

    verdict: str
    name: str

    def pattern(self) -> list[tuple[str, str]]:
        """Literals with what may precede each: nothing, any characters, or any within the host."""
        if "/" in self.name and not set(self.name) & {"*", "?"}:
            return [(c, "host" if i == 0 else "") for i, c in enumerate("." + self.name)] + [("", "any")]
        out, gap = [], "any"  # the canonical form starts with a dot that the glob doesn't see
        for i, c in enumerate("." + self.name):
            if c == "*":
                gap = "any"
            else:
                out.append((c, gap if i else ""))
                gap = ""
        return out + [("", gap)]


#: Sections of the crawl that are wanted or not. The longest rule that fits a URL decides.
SECTION_RULES = (Rule("allow", "org/"), Rule("block", "example.org/es/"), Rule("block", "example.org/en/1"),
                 Rule("allow", "com/fr/"), Rule("block", "com/de/"))
#: What decides on all other URLs: link farms, shops of ill repute and files that aren't pages are blocked.
GENERAL_RULES = tuple(Rule("block", glob) for glob in (
    "*spam*", "*casino*", "*porn*", "*viagra*", "*/login*", "*/cart/*", "*.zip", "*.exe", "*.jpg", "*.png", "*.mp4"))
OTHERWISE = "allow"


class GlobAutomaton:
    """All patterns side by side; the first in order that accepts a URL is its match."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        patterns = [r.pattern() for r in rules]
        self.alphabet = np.array(sorted({ord(c) for p in patterns for c, _ in p if c and c != "?"} | {ord("/")}), np.uint32)
        # A pattern with n literals takes n + 1 bits: bit k is set while k literals have matched.
        starts = np.cumsum([0, *[len(p) for p in patterns]])
        self.words = int(-(-starts[-1] // 64)) or 1
        classes = len(self.alphabet) + 1  # the last is for characters in no pattern
        take = np.zeros((classes, self.words * 64), bool)  # literal bits that a character sets
        stay = np.zeros((classes, self.words * 64), bool)  # bits that it leaves set
        first, accept = (np.zeros(self.words * 64, bool) for _ in range(2))
        slash = int(np.searchsorted(self.alphabet, ord("/")))
        self.rule_at = np.full(self.words * 64, -1)
        for number, (pattern, start) in enumerate(zip(patterns, starts[:-1], strict=True)):
            first[start] = True
            for k, (c, gap) in enumerate(pattern):
                if gap:
                    stay[:, start + k] = True
                    if gap == "host":
                        stay[slash, start + k] = False
                if c:
                    take[slice(None) if c == "?" else int(np.searchsorted(self.alphabet, ord(c))), start + k + 1] = True
            accept[start + len(pattern) - 1] = True
            self.rule_at[start + len(pattern) - 1] = number
        self.take, self.stay, self.first, self.accept = map(self._pack, (take, stay, first, accept))

    @staticmethod
    def _pack(bits: np.ndarray) -> np.ndarray:
        return np.packbits(bits, axis=-1, bitorder="little").view("<u8")

    def match(self, texts: Sequence[str]) -> np.ndarray:
        """Per text the number of the first rule that accepts it, or -1."""
        coded = [np.frombuffer(t.encode("utf-32-le", "replace"), "<u4") for t in texts]
        sizes = np.array([len(x) for x in coded], np.int64)
        order = np.argsort(-sizes, kind="stable")
        state = np.tile(self.first, (len(texts), 1))
        if len(texts):
            flat, starts = np.concatenate(coded), (np.cumsum(sizes) - sizes)[order]
            at = np.searchsorted(self.alphabet, flat)
            known = self.alphabet[np.minimum(at, len(self.alphabet) - 1)] == flat
            kinds, still = np.where(known, at, len(self.alphabet)), np.sort(sizes)
            for i in range(int(sizes.max())):
                n = len(texts) - int(np.searchsorted(still, i, side="right"))  # texts that go on, longest first
                now, kind = state[:n], kinds[starts[:n] + i]
                moved = now << np.uint64(1)
                moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
                state[:n] = (moved & self.take[kind]) | (now & self.stay[kind])
        accepted = np.unpackbits((state & self.accept).view(np.uint8), axis=1, bitorder="little").astype(bool)
        found = np.full(len(texts), -1)
        if accepted.size:
            found[order] = np.where(accepted.any(axis=1), self.rule_at[accepted.argmax(axis=1)], -1)
        return found


def host_of(url: Column) -> Column:
    """From after the first ``://`` to the next slash, question mark, hash or the end, A-Z lower-cased."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), upper, upper.lower())


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark, a hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, sections: Sequence[Rule] = SECTION_RULES, general: Sequence[Rule] = GENERAL_RULES,
               otherwise: str = OTHERWISE) -> DataFrame:
    """Add host, path, rule and verdict to each row of ``pages`` by its ``url``.

    The longest of ``sections`` that fits decides and is named in ``rule``.
    For other URLs the first fitting glob of ``general`` decides, or else
    ``otherwise``, and ``rule`` is null. Null URLs and those without ``://``
    have an empty host and path. Columns of these names are replaced.
    """
    rules = [*sorted(sections, key=lambda r: (-len(r.name), r.name)), *general]
    automaton = GlobAutomaton(rules)
    named = len(sections)
    kind = pa.struct([("rule", pa.string()), ("verdict", pa.string())])

    @F.arrow_udf("struct<rule:string,verdict:string>")
    def judge(urls: pa.Array) -> pa.Array:
        return pa.array([{"rule": rules[i].name if 0 <= i < named else None,
                          "verdict": rules[i].verdict if i >= 0 else otherwise}
                         for i in automaton.match(urls.to_pylist()).tolist()], kind)

    url = F.col("url").cast("string")
    judged = pages.withColumns({"host": host_of(url), "path": path_of(url)})
    judged = judged.withColumn("verdict", judge(F.concat(F.lit("."), "host", "path")))
    return judged.withColumns({"rule": F.col("verdict")["rule"], "verdict": F.col("verdict")["verdict"]})


def judge_urls_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdicts on every URL of the ``pages`` table."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
