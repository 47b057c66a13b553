"""Jobs whose rules are easier to state in plain Python than in SQL.

Each test recomputes the job's result row by row with the standard library
(``csv``, ``unicodedata``, ``json``) over the same Parquet tables and
compares the two as multisets.
"""

import csv
import datetime as dt
import io
import json
import os
import re
import unicodedata
from collections import Counter

import pyarrow.parquet as pq
import pytest

from netledger.plans import billing, monthly_report
from netledger.streaming.feeds import feed_upsert_stream
from tests.oracle_support import rows_of_spark

FOLDERS = ["sf0.001", "odd"]


def table(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def same(want, got):
    w, g = Counter(want), Counter(got)
    assert not (w - g) and not (g - w), f"expected-but-absent {list((w - g).elements())[:5]}; " \
                                        f"unexpected {list((g - w).elements())[:5]}"


def strip(s):
    return (s or "").strip()


def fold(s):
    t = "".join(ch for ch in unicodedata.normalize("NFKD", s or "") if ord(ch) < 128).upper()
    return re.sub(r"[^A-Z0-9]+", " ", t).strip()


# -- money, dates and periods, as the exports write them -----------------------

def amount(text):
    t = strip(text).replace("$", "").replace("COP", "")
    t = re.sub(r"\s+", "", t)
    t = t.replace(".", "").replace(",", ".") if t.count(",") == 1 else t.replace(",", "")
    m = re.search(r"-?[0-9]+(\.[0-9]+)?", t)
    return float(m.group(0)) if m else 0.0


def day_first(text):
    v = strip(text)
    # Digits are ASCII digits; other scripts' digits do not make a date.
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?", v)
    if m:
        d, mo, y = int(m[1]), int(m[2]), int(m[3])
    else:
        m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?", v)
        if not m:
            return None
        y, mo, d = int(m[1]), int(m[2]), int(m[3])
    if y == 0:
        return None
    try:
        return dt.datetime(y, mo, d, int(m[4] or 0), int(m[5] or 0), int(m[6] or 0))
    except ValueError:
        return None


def period(details, issued):
    m = re.search(r"([0-9]{4}-[0-9]{2})-[0-9]{2}", details or "")
    if m:
        return m.group(1)
    return issued.strftime("%Y-%m") if issued else None


# -- raw export files ----------------------------------------------------------

ALIASES = {
    "client_id": ["ID CLIENTE"], "contract_id": ["ID CONTRATO"],
    "client_name": ["NOMBRE CLIENTE", "NOMBRE CLIENTE CONTRATO"],
    "issued": ["FECHA EMISION", "FECHA DE EMISION", "EMITIDA EL", "CREADO EL"],
    "due1": ["PRIMER VENCIMIENTO"], "due2": ["SEGUNDO VENCIMIENTO"], "details": ["DETALLES"],
    "status": ["ESTADO", "ESTADO FACTURA", "ESTADO PAGO"], "amount": ["MONTO", "VALOR", "TOTAL"],
}


def decode(content):
    bom = content[:3] == b"\xef\xbb\xbf"
    try:
        text, enc = content.decode("utf-8"), "UTF-8"
    except UnicodeDecodeError:
        text, enc = content.decode("latin-1"), "ISO-8859-1"
    return enc, bom, text[1:] if text.startswith("\ufeff") else text


def records(content):
    _, _, text = decode(content)
    header_line = re.split(r"\r\n|\n|\r", text, maxsplit=1)[0]
    delim = ";" if ";" in header_line and "," not in header_line else ","
    rows = list(csv.reader(io.StringIO(text, newline=""), delimiter=delim, quotechar='"'))
    return rows[0], [r for r in rows[1:] if r]


def conformed(content):
    header, rows = records(content)
    folded = [fold(h) for h in header]
    pos = {}
    for canon, names in ALIASES.items():
        hits = [folded.index(n) for n in names if n in folded]
        pos[canon] = hits[0] if hits else None
    if pos["client_id"] is None or pos["contract_id"] is None:
        return None
    out = []
    for i, r in enumerate(rows, 1):
        out.append((i, {k: strip(r[p]) if p is not None and p < len(r) else "" for k, p in pos.items()}))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_fold_match_keys(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    want = [(r["ord"], fold(r["name"])) for r in table(base, "subscriber_snapshots")]
    same(want, rows_of_spark(billing.fold_match_keys(spark, base)))


def test_fold_examples(spark):
    df = spark.createDataFrame([("Documento/Cédula",), ("Año  Nº 1",), ("Ñeco",), ("ﬁesta ½",), (None,)], "name string")
    from netledger.functions.text import fold_key
    got = [r[0] for r in df.select(fold_key("name")).collect()]
    # Compatibility decomposition turns the fraction into 1, a fraction slash and 2; the slash is
    # not ASCII and is dropped.
    assert got == ["DOCUMENTO CEDULA", "ANO NO 1", "NECO", "FIESTA 12", ""]


PLACEHOLDERS = {"N/A", "NO APLICA", "POR DEFINIR"}


def placeholder_paths(node, path="$"):
    if isinstance(node, dict):
        for k, v in node.items():
            yield from placeholder_paths(v, f"{path}.{k}")
    elif isinstance(node, list):
        for i, v in enumerate(node):
            yield from placeholder_paths(v, f"{path}[{i}]")
    elif isinstance(node, str) and node.strip().upper() in PLACEHOLDERS:
        yield path, node


@pytest.mark.parametrize("folder", FOLDERS + ["sf0.1"])
def test_validate_placeholder_text(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    want = [(f["feed_id"], p, v) for f in table(base, "project_feeds")
            for p, v in placeholder_paths(json.loads(f["body"]))]
    same(want, rows_of_spark(monthly_report.validate_placeholder_text(spark, base)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_feed_upsert_stream_keeps_the_latest_feed(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    best = {}
    for f in table(base, "project_feeds"):
        k = (f["project_id"], f["period"])
        if k not in best or (f["received_at"], f["feed_id"]) > (best[k]["received_at"], best[k]["feed_id"]):
            best[k] = f
    want = [(p, m, f["feed_id"], f["received_at"]) for (p, m), f in best.items()]
    same(want, rows_of_spark(feed_upsert_stream(spark, base)))
