"""Derivatives of archived web responses: metadata and plain-text conversion records in the WARC format."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: The rest of a start tag; quoted values may hold ``>``.
REST = r"""\b(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+(?:>|\Z)"""
#: A head and what can stand in it. Its end tag may be missing: anything else, such as text, begins the body.
HEAD = (rf"<head{REST}(?:\s++|<!--.*?(?:-->|\Z)|<(title|script|style|template|noscript|noframes)\b.*?(?:</\2\s*>|\Z)|"
        rf"<(?:base|basefont|bgsound|link|meta|html|head){REST}|</(?!(?:head|body|html|br)\b)[a-z][^>]*+(?:>|\Z)|<[!?][^>]*+(?:>|\Z))*+(?:</head\s*>)?")
HIDDEN = re.compile(rf"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)|{HEAD}", re.DOTALL | re.IGNORECASE)
BREAKS = re.compile(r"</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|"
                    r"section|table|td|th|tr|ul)\b[^>]*+(?:>|\Z)", re.IGNORECASE)
TAG = re.compile(r"<[/!?a-zA-Z][^>]*+(?:>|\Z)")  # an unclosed one reaches to the end
SPACES = re.compile(r"[^\S\n]+")
LINES = re.compile(r" ?\n[ \n]*")


def plain_text(page: str) -> str:
    """The visible text of an HTML page, a line for each block."""
    text = TAG.sub("", BREAKS.sub("\n", HIDDEN.sub(" ", page)))
    return LINES.sub("\n", SPACES.sub(" ", html.unescape(text))).strip()


@F.pandas_udf(StringType())
def _plain_text(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for series in pages:
        yield series.map(plain_text)


def _record_id(*parts: Column) -> Column:
    """An identifier made from what a record holds, so that a task that runs again writes the same."""
    digest = F.sha2(F.concat_ws("\n", *parts), 256)
    cuts = [(1, 8), (9, 4), (14, 3), (18, 3), (21, 12)]
    a, b, c, d, e = (F.substring(digest, at, size) for at, size in cuts)
    return F.concat(F.lit("<urn:uuid:"), a, F.lit("-"), b, F.lit("-8"), c, F.lit("-8"), d, F.lit("-"), e, F.lit(">"))


def _digest(block: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(block.cast("binary"), 256))


def responses(pages: DataFrame, date: str) -> DataFrame:
    """Response records of stored pages ``(page_id, url, html)``, fetched at ``date`` (ISO 8601).

    Returns ``record_id, target_uri, date, http_headers, payload, payload_digest``. Null pages are empty responses.
    """
    payload = F.coalesce("html", F.lit(""))
    headers = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length(payload), F.lit("\r\n"))
    return pages.select(_record_id(F.lit("response"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.coalesce("url", F.lit("")), payload).alias("record_id"),
                        F.col("url").alias("target_uri"), F.lit(date).alias("date"), headers.alias("http_headers"), payload.alias("payload"),
                        _digest(payload).alias("payload_digest"))


def derivatives(records: DataFrame) -> DataFrame:
    """Two records for each response: ``metadata`` with its source's headers and digest, and ``conversion`` with its plain text.

    ``records`` has the columns of ``responses``. Returns ``record_id, type, refers_to, target_uri, date, source_digest,
    content_type, block, block_digest, concurrent_to``: both refer to the response, and each names the other. A page without
    text gives an empty conversion. Null URIs stay null and null payloads are empty; repeated responses give repeated records.
    """
    text = records.select("record_id", "target_uri", "date", "http_headers", "payload_digest",
                          F.octet_length(F.coalesce("payload", F.lit(""))).alias("size"), _plain_text(F.coalesce("payload", F.lit(""))).alias("text"))
    ids = {kind: _record_id(F.lit(kind), F.col("record_id")) for kind in ("metadata", "conversion")}
    fields = F.concat(F.lit("source-length: "), F.col("size"), F.lit("\r\nsource-payload-digest: "), F.coalesce("payload_digest", F.lit("")),
                      F.lit("\r\ntext-length: "), F.octet_length("text"), F.lit("\r\n\r\n"), F.coalesce("http_headers", F.lit("")))

    def record(kind: str, other: str, content: str, block: Column) -> Column:
        return F.struct(ids[kind].alias("record_id"), F.lit(kind).alias("type"), F.lit(content).alias("content_type"), block.alias("block"), ids[other].alias("concurrent_to"))

    both = F.array(record("metadata", "conversion", "application/warc-fields", fields), record("conversion", "metadata", "text/plain; charset=utf-8", F.col("text")))
    out = text.select(F.col("record_id").alias("refers_to"), "target_uri", "date", F.col("payload_digest").alias("source_digest"), F.inline(both))
    return out.select("record_id", "type", "refers_to", "target_uri", "date", "source_digest", "content_type", "block", _digest(F.col("block")).alias("block_digest"), "concurrent_to")


def record_text(records: DataFrame) -> DataFrame:
    """``record_id`` and the whole ``record`` as a WARC file holds it; files are records one after another."""
    names = {"WARC-Type": "type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to", "WARC-Target-URI": "target_uri", "WARC-Date": "date",
             "WARC-Concurrent-To": "concurrent_to", "WARC-Block-Digest": "block_digest", "Content-Type": "content_type"}
    lines = [F.concat(F.lit(f"{name}: "), F.col(column)) for name, column in names.items()]  # a null field has no line
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.concat(F.lit("Content-Length: "), F.octet_length("block")))
    return records.select("record_id", F.concat(head, F.lit("\r\n\r\n"), F.col("block"), F.lit("\r\n\r\n")).alias("record"))
