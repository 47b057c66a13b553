"""Secrets in texts. Keys and signed tokens are reported only if their decoded structure holds.

Patterns find assigned values, access key ids and long hexadecimal values. Beyond these, base64 and hexadecimal runs are decoded:
a private key is reported if the lengths of its encoding nest exactly, a token if its header names an algorithm and its
signature has that algorithm's length.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}+")
#: Kinds of findings in the order in which those of one place are listed; the first three are found by pattern alone.
KINDS = ("assign", "access", "hex", "key", "token")

#: A key between its marker lines, whose line ends may be written as ``\n``.
KEY_BLOCK = re.compile(r"-----BEGIN ([A-Z ]{0,40}+)-----([A-Za-z0-9+/=\s\\]*+)-----END \1-----")
#: Runs that can begin a key: a DER sequence, or the name of the OpenSSH format.
BASE64_KEY = re.compile(r"(?<![A-Za-z0-9+/])(?:M[A-P]|b3BlbnNzaC1rZXk)[A-Za-z0-9+/]{40,}+={0,2}")
HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])(?:30|6[Ff]70656[Ee]737368)[0-9A-Fa-f]{60,}+")
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])e[wy][A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++")
OPENSSH = b"openssh-key-v1\0"

INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30
#: Bytes in a signature of each algorithm; those by RSA are as long as the key, 128 bytes at least.
SIGNATURE_BYTES = {"HS256": {32}, "HS384": {48}, "HS512": {64}, "ES256": {64}, "ES256K": {64}, "ES384": {96}, "ES512": {132}, "EdDSA": {64, 114}}
RSA_ALGORITHMS = {"RS256", "RS384", "RS512", "PS256", "PS384", "PS512"}


def elements(data: bytes) -> list[tuple[int, bytes]]:
    """Tag and content of the DER elements that make up ``data``; none if their lengths don't fill it exactly."""
    found, at = [], 0
    while at < len(data):
        tag, size = data[at], data[at + 1] if at + 1 < len(data) else len(data)
        at += 2
        if size & 0x80:
            digits, at = data[at : at + (size & 0x7F)], at + (size & 0x7F)
            size = int.from_bytes(digits, "big")
        if at + size > len(data):
            return []
        found.append((tag, data[at : at + size]))
        at += size
    return found


def _der_key(data: bytes) -> str | None:
    outer = elements(data)
    parts = elements(outer[0][1]) if len(outer) == 1 and outer[0][0] == SEQUENCE else []
    tags = [tag for tag, _ in parts]
    names_algorithm = lambda part: [tag for tag, _ in elements(part)][:1] == [OBJECT_ID]
    if tags == [INTEGER] * 9:
        return "RSA private key"
    if tags == [INTEGER] * 6:
        return "DSA private key"
    if tags[:3] == [INTEGER, SEQUENCE, OCTETS] and names_algorithm(parts[1][1]) and elements(parts[2][1]):
        return "private key"
    if tags[:2] == [INTEGER, OCTETS] and parts[0][1] == b"\x01" and len(parts[1][1]) >= 20:
        return "EC private key"
    if tags == [SEQUENCE, OCTETS] and names_algorithm(parts[0][1]) and parts[1][1] and len(parts[1][1]) % 8 == 0:
        return "encrypted private key"
    return None


def _openssh_key(data: bytes) -> str | None:
    """After its name the format has three fields, a count, as many public keys, and the private part."""
    at, left = len(OPENSSH), 3
    while left:
        at += 4 + int.from_bytes(data[at : at + 4], "big")
        left -= 1
        if at > len(data):
            return None
    left = int.from_bytes(data[at : at + 4], "big") + 1
    at += 4
    while left and at < len(data):
        at += 4 + int.from_bytes(data[at : at + 4], "big")
        left -= 1
    return "OpenSSH private key" if not left and at == len(data) else None


def private_key(data: bytes) -> str | None:
    """What private key ``data`` encodes, if it is one from end to end."""
    return _openssh_key(data) if data.startswith(OPENSSH) else _der_key(data)


def _decoded(text: str, alphabet: bytes | None = None) -> bytes:
    """The bytes of a base64 text, whose padding may be missing; none if it isn't one."""
    text = text.rstrip("=")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), alphabet, validate=True)
    except (binascii.Error, ValueError):
        return b""


def signed_token(text: str) -> str | None:
    """The algorithm of a signed web token, if header, content and signature fit together."""
    header, _, signature = (_decoded(part, b"-_") for part in text.split("."))
    try:
        algorithm = json.loads(header)["alg"]
        fits = len(signature) >= 128 if algorithm in RSA_ALGORITHMS else len(signature) in SIGNATURE_BYTES.get(algorithm, ())
    except (ValueError, KeyError, TypeError, RecursionError):
        return None
    return f"{algorithm} token" if fits else None


def find_secrets(text: str) -> list[tuple[str, int, int, str | None]]:
    """Kind, start, end and, where it was confirmed, structure of each secret, in order of their places."""
    found = [("access", *m.span(), None) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [("assign", *m.span(), None) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= 8]
    found += [("hex", *m.span(), None) for m in HEX.finditer(text)]
    blocks = [(m.span(), private_key(_decoded(re.sub(r"\s|\\[nr]", "", m[2])))) for m in KEY_BLOCK.finditer(text)]
    bare = [(m.span(), private_key(_decoded(m[0]))) for m in BASE64_KEY.finditer(text)]
    bare += [(m.span(), private_key(bytes.fromhex(m[0]))) for m in HEX_KEY.finditer(text) if len(m[0]) % 2 == 0]
    bare = [key for key in bare if key[1] and not any(a <= key[0][0] < b for (a, b), _ in blocks)]
    found += [("key", *span, kind) for span, kind in blocks + bare if kind]
    found += [("token", *m.span(), kind) for m in TOKEN.finditer(text) if (kind := signed_token(m[0]))]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0]), f[2]))


def _find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    names = ("kind", "start", "end", "structure")
    for texts in batches:
        yield pd.Series([[dict(zip(names, f)) for f in find_secrets(t or "")] for t in texts], index=texts.index, dtype=object)


def secrets(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets`` of each row of ``documents (doc_id, text)``.

    ``secrets`` lists ``kind, start, end, structure`` by start, then kind; places count characters, and ``end`` is the first one
    after. The kinds are ``assign`` (a value of 8 characters or more given to a password, token or key), ``access`` (16 or more),
    ``hex`` (32 or more), and the confirmed ones, ``key`` and ``token``, whose ``structure`` says what they are. One place may
    have several kinds. Keys encrypted in the old way, with header lines before the data, can't be confirmed.

    Null and empty texts have no secrets. Ids may be null or repeat; other columns are ignored; an empty table gives no rows.
    """
    find = F.pandas_udf(_find, "array<struct<kind string, start int, end int, structure string>>")
    return documents.select("doc_id", find("text").alias("secrets"))
