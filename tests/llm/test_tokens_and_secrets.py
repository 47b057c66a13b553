"""Token alignment and secrets against plain-Python versions. All texts, keys and passwords are made up for the tests."""

import base64
import hashlib
import json
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from netledger.llm import credentials, jobs, token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, `row` int, a string, secrets string"  # columns that clash with the operators' own


def write(spark, folder, texts):
    spark.createDataFrame([(i, t, 1, "x", "y") for i, t in enumerate(texts)], SCHEMA).write.parquet(str(folder / "documents.parquet"))
    return str(folder)


def alignment(texts):
    """Token ids, bytes, groups and links of every text, one token end after another."""
    first = tokenizers.Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    rows = []
    for text in texts:
        whole = first.encode(f" {text}", add_special_tokens=False)
        a = [(i, bytes(byte[c] for c in t)) for i, t in zip(whole.ids, whole.tokens)]
        b = [(i, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode())
             for i in second.encode(text or "") for p in [second.id_to_piece(i)]]
        if not text or any(b"".join(t for _, t in side) != b" " + text.encode() for side in (a, b)):
            a = b = []
        groups, x, y, i, j = [], 0, 0, 0, 0
        while i < len(a):
            group, begin = ([], []), True
            while begin or x != y:
                begin = False
                if x <= y:
                    x, i = x + len(a[i][1]), i + 1
                    group[0].append(a[i - 1][0])
                else:
                    y, j = y + len(b[j][1]), j + 1
                    group[1].append(b[j - 1][0])
            groups.append(group)
        rows.append((len(a), len(b), groups, Counter((p, q) for g in groups for p in g[0] for q in g[1])))
    return rows


@pytest.mark.parametrize("most", [0, 300, 1 << 20])
def test_alignment_matches_a_plain_merge(spark, tmp_path, most, monkeypatch):
    rng = random.Random(4)
    texts = [None, "", " ", "  two  spaces\n\n\tand tabs ", "a", "▁", "▁ is changed", "naïve café 日本語のテキスト 🙂🙂 <|endoftext|> <s>", "x" * 3000, "\0 zero", "a b a b"]
    texts += ["".join(rng.choices("abcde  éüß\n1234.,!日本🙂", k=rng.choice([5, 80, 900]))) for _ in range(60)] + ["the same text again"] * 3
    monkeypatch.setattr(token_alignment, "LINKS", 500)
    monkeypatch.setattr(token_alignment, "with_support", lambda links, f=token_alignment.with_support: f(links, broadcast_pairs=most))
    monkeypatch.setattr(jobs, "with_support", token_alignment.with_support)
    got = jobs.document_token_links(spark, write(spark, tmp_path, texts)).collect()
    rows = alignment(texts)
    documents = Counter(pair for *_, links in rows for pair in links)
    best = Counter()
    for (a, _), n in documents.items():
        best[a] = max(best[a], n)
    want = []
    for i, (n_a, n_b, groups, links) in enumerate(rows):
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        want.append((i, n_a, n_b, len(groups), links.total(), sum(n for p, n in links.items() if documents[p] == best[p[0]]),
                     sum(n * documents[p] for p, n in links.items()), hashlib.sha256(text.encode()).hexdigest() if text else ""))
    assert sorted(map(tuple, got)) == want
    assert sum(w[1] > 0 for w in want) > 60


def test_pieces_of_a_merge_give_the_same_groups():
    rng = np.random.default_rng(3)
    for size in (1, 2, 7, 400):
        a, b = (np.append(np.sort(rng.choice(np.arange(1, 5 * size), size - 1, replace=False)), 5 * size) for _ in range(2))
        common = np.intersect1d(a, b)
        for piece in (1, 2, 5, 1000):
            for ends, groups in zip((a, b), token_alignment.common_groups(a, b, piece)):
                assert groups.tolist() == np.searchsorted(common, ends).tolist()


def test_no_rows_and_no_ids(spark, tmp_path):
    folder = write(spark, tmp_path, [])
    assert jobs.document_token_links(spark, folder).count() == jobs.document_secrets(spark, folder).count() == 0
    odd = spark.createDataFrame([(None, "password=12345678"), (None, "password=12345678"), (2, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, len(r.secrets)) for r in credentials.secrets(odd).collect()) == [(0, 1), (0, 1), (2, 0)]


def der(tag, *parts):
    data = b"".join(parts)
    size = bytes([len(data)]) if len(data) < 128 else bytes([0x82]) + len(data).to_bytes(2, "big")
    return bytes([tag]) + size + data


NUMBER = der(2, b"\1" + b"\x5a" * 60)
RSA = der(0x30, der(2, b"\0"), *[NUMBER] * 8)
ED25519 = der(0x30, der(2, b"\0"), der(0x30, der(6, b"\x2b\x65\x70")), der(4, der(4, b"\7" * 32)))
PUBLIC = der(0x30, der(0x30, der(6, b"\x2a\x86\x48")), der(3, b"\0" + b"\x33" * 60))
field = lambda data: len(data).to_bytes(4, "big") + data
OPENSSH = b"openssh-key-v1\0" + field(b"none") + field(b"none") + field(b"") + b"\0\0\0\1" + field(b"public" * 8) + field(b"private" * 8)


def web_token(header, signature):
    part = lambda data: base64.urlsafe_b64encode(data).decode().rstrip("=")
    return ".".join([part(json.dumps(header).encode()), part(b'{"sub":"made up"}'), part(signature)])


@pytest.mark.parametrize("text, structure", [
    (base64.b64encode(RSA).decode(), "RSA private key"), (RSA.hex().upper(), "RSA private key"), (base64.b64encode(ED25519).decode(), "private key"),
    (base64.b64encode(OPENSSH).decode(), "OpenSSH private key"), (web_token({"alg": "HS256"}, b"s" * 32), "HS256 token"),
    (base64.b64encode(PUBLIC).decode(), None), (base64.b64encode(RSA[:-9]).decode(), None), (web_token({"alg": "HS256"}, b"s" * 20), None),
    (web_token({"alg": ["HS256"]}, b"s" * 32), None), (web_token(["alg"], b"s" * 32), None), ("M" * 200, None), (base64.b64encode(OPENSSH[:-4] + b"\0").decode(), None)])
def test_only_whole_structures_are_reported(text, structure):
    found = [f for f in credentials.find_secrets(f"é see {text}, please") if f[0] in ("key", "token")]
    assert found == ([("key" if "key" in structure else "token", 6, 6 + len(text), structure)] if structure else [])


def test_a_key_block_is_one_finding():
    lines = "\n".join(re.findall(".{1,64}", base64.b64encode(RSA).decode()))
    block = f"-----BEGIN RSA PRIVATE KEY-----\n{lines}\n-----END RSA PRIVATE KEY-----"
    assert credentials.find_secrets(f"x {block} y") == [("key", 2, 2 + len(block), "RSA private key")]
    assert credentials.find_secrets(block.replace("\n", "\\n")) == [("key", 0, len(block) + block.count("\n"), "RSA private key")]
    assert credentials.find_secrets(block.replace("RSA PRIVATE", "CERTIFICATE").replace(lines, base64.b64encode(PUBLIC).decode())) == []


def test_pattern_findings_match_the_query(spark, tmp_path):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
    parts = ["password", "PASSWD", "api_key", "ApiKey", "secret", "token", ": ", "=", '"', "'", " ", "é", "🙂", "AKIA", "AKIA234567890ABCDEF", "0123456789abcdef", "abc", "G", "x=", "\n"]
    rng = random.Random(8)
    texts = [None, "", "ſecret=12345678", "token = " + "ab12" * 10] + ["".join(rng.choices(parts, k=30)) for _ in range(300)]
    want = []
    for i, text in enumerate(texts):
        spans = [[("assign", *m.span()) for m in assign.finditer(text or "") if len(m[2]) >= 8]]
        spans += [[(kind, *m.span()) for m in re.finditer(p, text or "") if len(m[0]) >= least] for kind, p, least in (("access", "AKIA[A-Z0-9]+", 16), ("hex", "[0-9a-f]+", 32))]
        order = sorted((s for kind in spans for s in kind), key=lambda s: (s[1], ["assign", "access", "hex"].index(s[0])))
        shown = ",".join("%s:%d:%d" % s for s in order)
        want.append((i, *map(len, spans), hashlib.sha256(shown.encode()).hexdigest(), shown))
    got = jobs.document_secrets(spark, write(spark, tmp_path, texts)).drop("n_key", "n_token").collect()
    assert sorted(map(tuple, got)) == want
    assert all(sum(w[k] for w in want) > 20 for k in (1, 2, 3))


@pytest.mark.parametrize("text", ["eyJ" * 300_000, "M" * 10**6, "-----BEGIN " * 90_000, "password " * 100_000, "token" + " " * 10**6, "a" * 10**6, "AKIA" * 250_000])
def test_long_runs_take_linear_time(text):
    import time

    begun = time.process_time()
    credentials.find_secrets(text)
    assert time.process_time() - begun < 5
