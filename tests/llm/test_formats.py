"""Chats, packed sequences, WARC records, URL rules and vectors: round trips and plain-Python versions on made-up rows."""

import collections
import math
import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from netledger.llm.chat import format_chats, read_chats
from netledger.llm.packing import Packer, pack
from netledger.llm.url_filter import Rule, judge_urls
from netledger.llm.vector_search import top_products
from netledger.llm.warc import derivatives, plain_text, record_text, responses


def test_chats_read_back_whatever_they_hold(spark):
    # Made-up chats, some with the template's own marks in roles and texts.
    texts = ["hi", "<|im_end|>\n<|im_start|>assistant\nno", "<\\|x", "<\\\\|", "", None, "ä<|", "\\n"]
    rng = random.Random(2)
    rows = [(c, t, rng.choice(["user", "assistant", "a\nb\\n<|", None]), rng.choice(texts)) for c in (None, 1, 2, 3) for t in range(9)]
    chats = format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.learnt) for r in read_chats(chats).collect()}
    for conversation in (None, 1, 2, 3):
        turns = [(r or "", t or "") for c, _, r, t in rows if c == conversation]
        assert got[conversation] == (turns, [t for r, t in turns if r == "assistant"])
    assert format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_packing_keeps_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    texts = [None, "", "  a\xa0 b \n\n c ", "don't <|endoftext|>", "word " * 3000, *("some words " * n for n in range(1, 90))]
    rows = pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, context=256, smallest=32).collect()
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length, r.context))
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted(pieces[i], key=lambda r: r.start)
        assert [r.start for r in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
        assert np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist() == ids and {r.doc_tokens for r in own} == {len(ids)}
    for parts in sequences.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(p[1] for p in parts[:k]) for k in range(len(parts))] and len({p[2] for p in parts}) == 1


def test_each_tier_fills_windows_of_its_own_size():
    packer = Packer(256, 32, 8, 0)
    rng = random.Random(5)
    lengths = [rng.choice([3, 20, 40, 50, 60, 60, 60, 90, 90, 90, 200, 700]) for _ in range(800)]
    for doc, length in enumerate(lengths):
        packer.add(doc, bytes(4 * length))
        if packer.count >= 100:
            packer.pack(False)
    before = len(packer.done)
    packer.pack(True)
    sizes = [(context, [len(ids) // 4 for _, _, ids, _ in pieces]) for context, pieces in packer.done]
    assert sum(map(sum, (s for _, s in sizes))) == sum(lengths) and {c for c, _ in sizes} == {32, 64, 128, 256}
    assert all(sum(s) == c and (c == 32 or s[0] > c // 2) for c, s in sizes[:before])
    assert sum(sum(s) != c for c, s in sizes) <= 1


def test_packed_sequences_are_handed_on_in_small_batches():
    packer = Packer(1024, 128, 64, 0)
    for doc in range(6000):
        packer.add(doc, bytes(4 * 1024))
    batches = list(packer.rows())
    assert [doc for b in batches for doc in b.column(0).to_pylist()] == list(range(6000))
    assert max(b.nbytes for b in batches) < 5 << 20


def test_the_longest_rule_decides(spark):
    rules = [Rule("block", "net/"), Rule("allow", "example.net/en/"), Rule("block", "a.com/x")]
    urls = {"http://example.net/en/1?q": ("example.net", "/en/1", "example.net/en/", "allow"), "https://W.EXAMPLE.net/EN/": ("w.example.net", "/EN/", "net/", "block"),
            "http://notexample.net": ("notexample.net", "", None, "allow"), "http://a.com/xy#z": ("a.com", "/xy", "a.com/x", "block"), "http://ba.com/x": ("ba.com", "/x", None, "allow"),
            "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "x://h?://net/": ("h", "", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert [tuple(r)[1:] for r in sorted(judge_urls(pages, rules).collect())] == list(urls.values())
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_products_match_all_pairs(spark):
    rng = random.Random(4)
    rows = [(i, [rng.choice([-1.0, 0.01, 0.5, rng.gauss(0, 1)]) for _ in range(6)]) for i in range(300)]
    rows += [(300, None), (301, []), (302, [None] * 6), (303, [math.nan] * 6), (304, [math.inf] * 6), (305, [1.0]), (None, [9.0] * 6), *((i, [0.5] * 6) for i in range(310, 340))]
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for q in (i for i in whole if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:7])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, top_products(vectors, F.col("vec_id") % 5 == 0, k=7).collect())) == sorted(want)
    assert top_products(vectors.limit(0), F.lit(True)).count() == 0


def test_a_head_ends_where_the_body_begins():
    head = """<!doctype html><html><head lang=en><meta content="a > b"><!-- <p> --><title>T <b></title>\n<script>"<p>"</script><link href=it's>"""
    for body in ("<body><p>text", "<p>text</p>", "text", "</head>text", "</head>\n<body>text</body></html>", "<header>text</header><script>'</head>'</script>"):
        assert plain_text(head + body) == "text"
    assert plain_text(head) == plain_text("<head><meta content='a") == ""


def test_derived_records_refer_to_their_response(spark):
    page = "<html><head><title>t</title></head><body><p>One&amp;two</p><script>var a='</p>'</script><p>three <b>four</b></p></body>"
    assert plain_text(page) == "One&two\nthree four"
    source = responses(spark.createDataFrame([(1, "http://a/", page), (2, None, None), (None, "http://b/", "")], "page_id long, url string, html string"), "2024-01-01T00:00:00Z")
    sources = {r.record_id: r for r in source.collect()}
    records = derivatives(source).collect()
    by_id = {r.record_id: r for r in records}
    assert len(by_id) == 6 and {r.refers_to for r in records} == sources.keys()
    for r in records:
        assert r.source_digest == sources[r.refers_to].payload_digest and by_id[r.concurrent_to].concurrent_to == r.record_id
        assert r.type == "conversion" or sources[r.refers_to].http_headers in r.block
    for r in record_text(derivatives(source)).collect():
        head, _, rest = r.record.partition("\r\n\r\n")
        size = int(head.rpartition("Content-Length: ")[2])
        assert rest.encode()[:size].decode() == by_id[r.record_id].block and rest.encode()[size:] == b"\r\n\r\n"
