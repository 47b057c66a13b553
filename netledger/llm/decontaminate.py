"""Benchmark passages in a training corpus, found through a positional inverted index, in DataFrame operations only.

Each window of a test item is searched by its rarest term. The index keeps the postings of these terms: document, position
and the words around. A posting's position less the term's offset in the item is where the item would begin; from there
the other terms' lists are intersected in place, outwards from the rarest term.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netledger.storage import saved

#: What lies between words; words are runs of ASCII letters and digits and of all characters beyond ASCII.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Characters of search terms and their neighbours that one broadcast may hold; more are searched in several passes.
BROADCAST_CHARS = 16_000_000


def _words(text: Column) -> Column:
    """The words of a text, then an empty string; one more comes first if the text begins between words."""
    return F.split(F.concat(F.coalesce(text, F.lit("")), F.lit(" ")), BETWEEN)


def _folded(words: Column) -> Column:
    return F.transform(words, lambda w: F.translate(w, UPPER, LOWER))


def search_terms(items: DataFrame, window: int) -> DataFrame:
    """The rarest term of every window of every item: ``item_id, term, offset, before, after, needed``.

    Rare is what occurs least often in the items, then what is longer. ``before`` runs backwards from the term; both reach
    as far as a window can. An item of fewer words is one window.
    """
    words = F.filter(_folded(_words(F.col("text"))), lambda w: w != "")
    items = items.select("item_id", words.alias("words")).where("item_id IS NOT NULL AND size(words) > 0")
    places = items.select("item_id", "words", F.posexplode("words").alias("offset", "term"))
    counts = places.groupBy("term").count()
    ahead = Window.partitionBy("item_id", "words").orderBy("offset").rowsBetween(0, window - 1)
    rarest = F.min(F.struct("count", -F.length("term"), -F.col("offset"), "term")).over(ahead)
    size, at = F.size("words"), F.col("offset")
    return (places.join(counts, "term")
            .withColumn("rarest", rarest).where(at <= F.greatest(size - window, F.lit(0)))
            .select("item_id", "words", F.col("rarest.term").alias("term"), (-F.col("rarest.col3")).alias("offset")).distinct()
            .select("item_id", F.lower("term").alias("key"), "term", "offset",
                    F.reverse(F.slice("words", F.greatest(at - window + 2, F.lit(1)), F.least(at, F.lit(window - 1)))).alias("before"),
                    F.slice("words", at + 2, window - 1).alias("after"), F.least(size, F.lit(window)).alias("needed")))


def _agree(x: str, y: str) -> Column:
    """How many words two lists have in common from their beginning on."""
    same = F.zip_with(x, y, lambda a, b: F.coalesce(a == b, F.lit(False)))
    first = F.array_position(same, False)
    return F.when(first > 0, first - 1).otherwise(F.size(same)).cast("int")


def token_postings(documents: DataFrame, terms: DataFrame, window: int) -> DataFrame:
    """The stored postings of the search terms: ``row, doc_id, key, at, left, around``.

    ``around`` holds the words near position ``at``, ``left`` of them before it. The empty string that ends each document is
    indexed as well, so that counting words takes no second scan. Only keys meet the documents here, and no expression that
    Spark can't compile: each word of the corpus passes this join.
    """
    keys = terms.select("key").distinct()
    chars = keys.agg(F.sum(F.length("key"))).first()[0] or 0
    passes = 1 + chars // BROADCAST_CHARS
    words = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", _words(F.col("text")).alias("words"))
    places = words.select("row", "doc_id", "words", F.posexplode("words").alias("at", "word")).withColumn("key", F.lower("word"))
    found = []
    for k in range(passes):
        part = keys.where(F.pmod(F.xxhash64("key"), F.lit(passes)) == k)
        part = part.union(keys.sparkSession.range(1).select(F.lit(""))) if k == 0 else part
        found.append(places.join(F.broadcast(part), "key", "left_semi"))
    at = F.col("at")
    around = F.when(F.col("key") != "", F.slice("words", F.greatest(at - window + 2, F.lit(1)), 2 * window - 1))
    return saved(reduce(DataFrame.union, found).select(
        "row", "doc_id", "key", (at - (F.element_at("words", 1) == "").cast("int")).alias("at"),
        F.least(at, F.lit(window - 1)).alias("left"), around.alias("around")))


def phrase_matches(documents: DataFrame, items: DataFrame, *, window: int = 13, proximity: bool = False) -> DataFrame:
    """Where windows of ``items (item_id, text)`` occur in ``documents (doc_id, text)``.

    Returns ``row, doc_id, item_id, start, end, exact``: positions of the first and last matching word. Each match is as long
    as the window around its rarest term allows, so matches overlap; together they cover every occurrence. With ``proximity``,
    rows with ``exact`` false tell where all words near the rarest term in an item stand near it in the document, in any order.

    ``row`` tells repeated rows and null ids apart. Each document also has a row without an item, whose ``end`` is its number
    of words. A-Z are lower-cased. Null or empty texts have no words; items without words or id match nothing.
    """
    terms = saved(search_terms(items, window))
    postings = token_postings(documents, terms, window)
    ends = postings.where("key = ''").groupBy("row", "doc_id").agg(F.max("at").alias("end"))
    near = _folded(F.col("around"))
    found = (postings.where("key != ''").join(terms, "key").withColumn("near", near)
             .withColumn("same", F.get("near", "left") == F.col("term"))
             .withColumn("behind", F.reverse(F.slice("near", 1, F.col("left"))))
             .withColumn("ahead", F.slice("near", F.col("left") + 2, window - 1)).where("same")
             .withColumn("l", _agree("behind", "before")).withColumn("r", _agree("ahead", "after"))
             .withColumn("exact", F.expr("l + r + 1 >= needed")))
    all_near = F.size(F.array_except(F.concat("before", "after"), "near")) == 0
    found = found.where(F.col("exact") | all_near) if proximity else found.where("exact")
    matches = found.select("row", "doc_id", "item_id", F.when(F.col("exact"), F.col("at") - F.col("l")).otherwise(F.col("at")).alias("start"),
                           F.when(F.col("exact"), F.col("at") + F.col("r")).otherwise(F.col("at")).alias("end"), "exact")
    return matches.unionByName(ends, allowMissingColumns=True)


def contamination(documents: DataFrame, items: DataFrame, *, window: int = 13, percent: int = 5) -> DataFrame:
    """How much of each document stands in windows of test items.

    Returns ``doc_id, n_words, n_hit, n_items, item_ids, contaminated``, one row per input row: words within any occurrence of
    a window, the items found (as sorted strings), and whether at least ``percent`` of the words, and any, are hit.
    """
    found = phrase_matches(documents, items, window=window).groupBy("row", "doc_id").agg(
        F.max(F.when(F.col("item_id").isNull(), F.col("end"))).alias("n_words"),
        F.array_sort(F.collect_set(F.when(F.col("item_id").isNotNull(), F.struct("start", "end")))).alias("spans"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    nothing = F.struct(F.lit(-1).alias("end"), F.lit(0).alias("hit"))
    hit = F.aggregate("spans", nothing, lambda a, s: F.struct(
        F.greatest(a["end"], s["end"]).alias("end"),
        (a["hit"] + F.greatest(s["end"] - F.greatest(a["end"], s["start"] - 1), F.lit(0))).alias("hit")), lambda a: a["hit"])
    hits = found.select("doc_id", F.col("n_words").cast("long").alias("n_words"), hit.cast("long").alias("n_hit"),
                        F.size("item_ids").cast("long").alias("n_items"), "item_ids")
    return hits.withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words")))
