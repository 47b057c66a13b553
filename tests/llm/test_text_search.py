"""Near duplicates and benchmark passages against plain-Python versions, on made-up texts."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import drop_contaminated, drop_near_duplicates
from netledger.llm import ngram_join
from netledger.llm.decontaminate import contamination, phrase_matches
from netledger.operators.components import components
from netledger.llm.ngram_join import near_duplicates
from netledger.llm.shingles import POWERS, text_buffer, word_hashes

SCHEMA = "doc_id long, text string, component_id string, `row` int, n long"  # columns that clash with the operators' own


def texts(seed, count=120):
    """Texts of a small vocabulary: random ones, copies with a few words changed, exact copies and odd values."""
    rng, out = random.Random(seed), [None, "", " \t\n", "A", "a", "a B", "É é a", "x" * 5000]
    words = [f"w{i}" for i in range(60)] + ["The", "THE", "é", "É"]
    while len(out) < count:
        if len(out) > 20 and rng.random() < 0.6:
            text = (rng.choice(out[8:]) or "").split(" ")
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                text[rng.randrange(len(text))] = rng.choice(words)
            out.append(" ".join(text))
        else:
            out.append(" ".join(rng.choices(words, k=rng.choice([3, 12, 40, 150]))))
    return out


def table(spark, values, first=0):
    return spark.createDataFrame([(i + first, t, "x", 1, 2) for i, t in enumerate(values)], SCHEMA)


def test_words_have_one_hash_wherever_they_stand():
    """Also across the blocks in which bytes are hashed, whose powers take little of a worker's memory."""
    long = "y" * 300_000
    hashes, counts = word_hashes(*text_buffer(pa.array(["word " * 100_000, f"a {long} word", None, long])))
    assert counts.tolist() == [100_000, 3, 0, 1]
    assert set(hashes[:100_000]) == {hashes[100_002]} and hashes[100_001] == hashes[100_003] != hashes[100_002]
    assert sum(p.nbytes for p in POWERS) <= 4 << 20


@pytest.mark.parametrize("words, percent", [(3, 90), (2, 60)])
def test_components_match_all_pairs(spark, words, percent):
    values = texts(words)
    sets, root = [], {}
    for text in values:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())

    def find(x):
        while root.get(x, x) != x:
            x = root[x]
        return x

    for b, y in enumerate(sets):
        for a, x in enumerate(sets[:b]):
            if x and 100 * len(x & y) >= percent * len(x | y) and find(a) != find(b):
                root[max(find(a), find(b))] = min(find(a), find(b))
    got = near_duplicates(table(spark, values), words=words, percent=percent).collect()
    assert sorted(map(tuple, got)) == [(i, len(s), find(i)) for i, s in enumerate(sets)]


def test_a_common_part_gives_fewer_pairs_than_documents():
    """Also where all its documents may be similar and none are linked yet."""
    count, bits = 200, np.full(16, 7, np.uint64).tobytes()
    part = pa.table({"mark": [5] * count, "i": [0] * count, "j": [0] * count, "id": range(count), "root": range(count),
                     "n": [48] * count, "bits": [bits] * count})
    pairs = pa.Table.from_batches(ngram_join._similar_rows(80, True)(part.to_batches(max_chunksize=64)))
    assert pairs.num_rows == count - 1
    label = np.arange(count)
    ngram_join.joining(label, *(pairs.column(c).to_numpy() for c in "ab"))
    assert not label.any()


def test_links_of_a_group_are_found_across_its_blocks(spark, monkeypatch):
    """Texts that change by one word each: the first and the last have nothing in common."""
    values = [" ".join(f"w{k}" for k in range(i, i + 40)) for i in range(0, 60)]
    monkeypatch.setattr(ngram_join, "SHINGLES", 300)
    monkeypatch.setattr(ngram_join, "FEW", 2)
    got = near_duplicates(table(spark, values), words=1, percent=95).collect()
    assert {r.component_id for r in got} == {0} and len(got) == 60


def test_rows_without_id_and_empty_tables(spark):
    odd = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (3, "a b c"), (3, "a b c")], "doc_id long, text string")
    assert sorted(map(str, (r.component_id for r in near_duplicates(odd).collect()))) == ["3", "3", "None", "None"]
    assert near_duplicates(odd.limit(0)).count() == 0
    assert contamination(odd, spark.createDataFrame([(1, "A b")], "item_id long, text string")).where("n_hit = 2 AND n_words = 3").count() == 4
    assert contamination(odd.limit(0), odd.selectExpr("doc_id AS item_id", "text")).count() == 0


def test_a_chain_is_one_component(spark):
    links = spark.range(30).selectExpr("id AS a", "id + 1 AS b")
    assert {(r.node, r.root) for r in components(links).collect()} == {(i, 0) for i in range(1, 31)}


def test_contamination_matches_every_window(spark):
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    low = lambda t: word.findall("".join(c.lower() if c < "\x80" else c for c in t or ""))
    docs, rng = texts(9, 80), random.Random(1)
    items = [None, "...", "The", "w1, W2!", " ".join(low(docs[30])[:14]), docs[40], docs[41], docs[50] + " tail w3"]
    docs = [f"- {t}" if t and rng.random() < 0.3 else t for t in docs]
    windows = {}
    for i, item in enumerate(items):
        w = low(item)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[k:k + 13]), set()).add(str(i))
    want = []
    for i, text in enumerate(docs):
        w, hit, found = low(text), set(), set()
        for size in {len(k) for k in windows}:
            for k in range(len(w) - size + 1):
                if ids := windows.get(tuple(w[k:k + size])):
                    hit.update(range(k, k + size))
                    found |= ids
        want.append((i, len(w), len(hit), sorted(found)))
    tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = contamination(table(spark, docs), tests).select("doc_id", "n_words", "n_hit", "item_ids").collect()
    assert sorted(map(tuple, got)) == want


def test_words_in_another_order_are_near(spark):
    docs = spark.createDataFrame([(1, "so red green blue here"), (2, "blue green red"), (3, "red green")], "doc_id long, text string")
    items = spark.createDataFrame([(5, "red green blue")], "item_id long, text string")
    found = phrase_matches(docs, items, proximity=True).where("item_id IS NOT NULL").select("doc_id", "exact").distinct().collect()
    assert sorted(map(tuple, found)) == [(1, True), (2, False)]


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(7, text), (7, text), (3, f"{text} more"), (None, text), (5, "a text of its own"), (5, "a text of its own"),
            (None, "one without an id"), (None, "one without an id"), (None, "another without an id"), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, got), key=str) == sorted([rows[2], rows[4], rows[6], rows[8], rows[9]], key=str)


def test_contaminated_rows_go_whatever_their_ids(spark, tmp_path):
    item = " ".join(f"w{i}" for i in range(20))
    spark.createDataFrame([("b", item), (None, "clean")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, item), (1, "clean text"), (None, item), (None, f"{item} more"), (None, None), (2, ""), (2, "")]
    got = drop_contaminated(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([rows[1], *rows[4:]], key=str)
