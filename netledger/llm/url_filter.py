"""Host and path rules for URLs, looked up by their rarest literal token before any pattern runs."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What lies between the tokens of a URL.
BETWEEN = r"[./?#:=&_-]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``place`` is a host and the beginning of a path, such as ``example.net/en/``; it also covers subdomains."""

    verdict: str
    place: str

    def tokens(self) -> list[str]:
        """Tokens that each URL under this rule has: the host's, and those that the path completes."""
        host, _, path = self.place.partition("/")
        return [t for t in re.split(BETWEEN, f"{host}/{path}")[:-1] if t]

    def pattern(self) -> re.Pattern:
        host, slash, path = self.place.partition("/")
        return re.compile(rf"(?:.*\.)?{re.escape(host)}\n{re.escape(slash + path)}", re.DOTALL)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], *, default: str = "allow") -> DataFrame:
    """Each row of ``pages (page_id, url)`` with ``host, path, rule, verdict``.

    The host follows the first ``://``, A-Z lower-cased, up to ``/``, ``?``, ``#`` or the end; the path follows up to ``?``, ``#``
    or the end. URLs that are null or lack ``://`` have neither. Of the rules that fit, the longest decides, then the first in
    the alphabet; without one ``rule`` is null and the verdict is ``default``. Rows may repeat; other columns are ignored.
    ``rules`` go to every task and must fit in its memory.
    """
    rest = F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), UPPER, LOWER)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    urls = pages.select("page_id", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    literals = sorted({t for rule in rules for t in rule.tokens()})
    tokens = urls.select(F.explode(F.array_distinct(F.split(F.concat_ws("/", "host", "path"), BETWEEN))).alias("token"))
    counts = dict(tokens.where(F.col("token").isin(literals)).groupBy("token").count().collect())  # no more rows than literals
    index = defaultdict(list)
    for rule in sorted(set(rules), key=lambda r: (-len(r.place), r.place, r.verdict)):
        index[min(rule.tokens(), key=lambda t: (counts.get(t, 0), t), default="")].append((-len(rule.place), rule.place, rule.verdict))
    patterns = {rule.place: rule.pattern() for rule in rules}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        between = re.compile(BETWEEN)
        for batch in batches:
            found = []
            for host, path in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                known = index.keys() & {"", *between.split(f"{host}/{path}")}
                fits = (r for token in known for r in index[token] if patterns[r[1]].match(f"{host}\n{path}"))
                found.append(min(fits, default=(0, None, default))[1:])
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array([f[i] for f in found], pa.string()) for i in (0, 1))],
                                             ["page_id", "host", "path", "rule", "verdict"])

    return urls.mapInArrow(run, f"page_id {urls.schema[0].dataType.simpleString()}, host string, path string, rule string, verdict string")
