"""Allow and block lists for URLs, matched by a trie over host labels and path segments.

The host's labels lead into the trie from the right, so a rule for
``example.com`` also covers ``shop.example.com``. Each host node has a second
trie over path segments. The most specific host wins, then the longest path, so
an allow entry can open a part of a blocked host and the reverse.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

# The trie is broadcast, so its size is checked first.
MAX_TRIE_BYTES = 256 << 20

_PARTS = re.compile(r".*?://([^/?#]*)([^?#]*)", re.DOTALL)
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host with its subdomains, below a path prefix."""

    verdict: str
    host: str
    path: str = "/"


@dataclass
class _Path:
    segments: dict[str, _Path] = field(default_factory=dict)
    # Rules whose path ends inside the next segment: (its beginning, rule), longest first.
    tails: list[tuple[str, Rule]] = field(default_factory=list)


@dataclass
class _Host:
    labels: dict[str, _Host] = field(default_factory=dict)
    paths: _Path | None = None
    everywhere: Rule | None = None  # a rule without a path also fits URLs without one


class UrlTrie:
    """Longest-match lookup. Of two rules for the same host and path, block wins."""

    def __init__(self, rules: Iterable[Rule]):
        self.root = _Host()
        for rule in sorted(rules, key=lambda r: r.verdict != "block"):
            node = self.root
            for label in reversed(rule.host.translate(_LOWER).split(".")):
                node = node.labels.setdefault(label, _Host())
            if not rule.path:
                node.everywhere = node.everywhere or rule
                continue
            node.paths = node.paths or _Path()
            place, (*closed, tail) = node.paths, rule.path.removeprefix("/").split("/")
            for segment in closed:
                place = place.segments.setdefault(segment, _Path())
            if tail not in (t for t, _ in place.tails):
                place.tails.append((tail, rule))
                place.tails.sort(key=lambda x: -len(x[0]))

    def match(self, host: str, path: str) -> Rule | None:
        node, hosts = self.root, []
        for label in reversed(host.split(".")):
            if (node := node.labels.get(label)) is None:
                break
            hosts.append(node)
        segments = path[1:].split("/") if path else []
        for node in reversed(hosts):
            if found := self._below(node.paths, segments) or node.everywhere:
                return found
        return None

    @staticmethod
    def _below(place: _Path | None, segments: list[str]) -> Rule | None:
        best = None
        for segment in segments:
            if place is None:
                break
            best = next((rule for tail, rule in place.tails if segment.startswith(tail)), best)
            place = place.segments.get(segment)
        return best


def split_url(url: str | None) -> tuple[str, str]:
    """Lower-cased host and path; both empty for a null or a URL without ``://``."""
    found = _PARTS.match(url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


def judge_urls(pages: DataFrame, rules: Iterable[Rule], id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per input row: ``id_col``, host, path, rule and verdict.

    ``rule`` is the deciding entry as host and path (null: none fits, and the
    verdict is ``default``). Null and malformed URLs have an empty host and path.
    Repeated rows are judged one by one; other columns are ignored, so their
    names can't clash. Raises ValueError if the trie is too large to broadcast.
    """
    trie = UrlTrie(rules)
    if (size := len(pickle.dumps(trie))) > MAX_TRIE_BYTES:
        raise ValueError(f"the rules take {size} bytes as a trie; at most {MAX_TRIE_BYTES} are broadcast")
    shared = pages.sparkSession.sparkContext.broadcast(trie)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match = shared.value.match
        for batch in batches:
            split = [split_url(url) for url in batch.column(1).to_pylist()]
            found = [match(*parts) for parts in split]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([host for host, _ in split], pa.string()),
                    pa.array([path for _, path in split], pa.string()),
                    pa.array([r and r.host + r.path for r in found], pa.string()),
                    pa.array([r.verdict if r else default for r in found], pa.string()),
                ],
                names=["id", "host", "path", "rule", "verdict"],
            )

    kind = pages.schema[id_col].dataType.simpleString()
    judged = pages.select(id_col, url_col).mapInArrow(judge, f"id {kind}, host string, path string, rule string, verdict string")
    return judged.withColumnRenamed("id", id_col)
