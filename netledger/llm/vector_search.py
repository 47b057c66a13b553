"""Exact top-k inner products with a vector-approximation file.

Each dimension is cut into cells of one width. A block's cells bound every inner product; exact vectors are then read in the
order of these bounds, until no bound left can reach the k-th best product found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries compared in one step.
BLOCK, QUERIES = 4096, 1024
#: Cells a dimension is cut into.
CELLS = 64
#: Exact vectors read per query at once.
READ = 64


def block_top(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple:
    """Row of the query, id and product of each query's ``k`` best vectors in a block; ties go to smaller ids."""
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    low = int(vectors.min())
    width = (int(vectors.max()) - low) // CELLS + 1
    cells = ((vectors - low) // width).astype(np.uint8)
    middle = cells.astype(np.float64) * width + (low + (width - 1) / 2)
    # Half a cell's width in each dimension, and what floating point may round.
    bound = queries.astype(np.float64) @ middle.T
    slack = np.abs(queries).sum(axis=1, dtype=np.float64)[:, None] * (width - 1) / 2
    bound += slack + 1e-9 * (np.abs(bound) + slack) + 1e-6
    rows, found, products = [], [], []
    for i, query in enumerate(queries):
        bound[i, ids == query_ids[i]] = -np.inf
        best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
        size = READ + k
        while True:  # each turn reads more vectors; most queries need one
            size = min(size, len(ids))
            read = np.argpartition(-bound[i], size - 1)[:size] if size < len(ids) else np.arange(len(ids))
            read = np.sort(read[np.isfinite(bound[i, read])])
            exact = vectors[read] @ query
            top = np.lexsort((ids[read], -exact))[:k]
            best_ids, best = ids[read][top], exact[top]
            unread = bound[i, np.argpartition(-bound[i], size)[size]] if size < len(ids) else -np.inf
            if size == len(ids) or len(best) == k and unread < best[-1]:
                break
            size *= 4
        rows.append(np.full(len(best), i))
        found.append(best_ids)
        products.append(best)
    return np.concatenate(rows), np.concatenate(found), np.concatenate(products)


def top_products(vectors: DataFrame, is_query, *, k: int = 20, scale: int = 64) -> DataFrame:
    """For each row of ``vectors (vec_id, embedding)`` where ``is_query`` holds, the ``k`` rows of highest inner product.

    Components x count as ``floor(scale * x)``. Returns ``query_id, rank, vec_id, score``; ties go to the smaller id, and a query
    isn't its own result. Vectors that are null, empty or hold null or non-finite components take no part, nor do null ids;
    only vectors of one length are compared. Ids must be unique; other columns are ignored; products must fit 64 bits.
    """
    value = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & sound).select(
        F.col("vec_id").cast("long").alias("id"), is_query.alias("asks"), F.size("embedding").alias("size"),
        F.transform(value, lambda x: F.floor(x * scale)).alias("v"))

    def blocks(rows: DataFrame, count: int, name: str) -> DataFrame:
        return rows.groupBy("size", F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias(name)).agg(
            F.collect_list("id").alias(f"{name}_ids"), F.flatten(F.collect_list("v")).alias(f"{name}_v"))

    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    count = 1 + total // BLOCK
    asked = blocks(rows.where("asks"), 1 + asking // QUERIES, "q").withColumn("b", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
    pairs = asked.join(blocks(rows, count, "b"), ["size", "b"]).select("size", "q_ids", "q_v", "b_ids", "b_v")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                size = batch.column(0)[i].as_py()
                query_ids, queries, ids, block = (c[i].values.to_numpy(zero_copy_only=False) for c in batch.columns[1:])
                row, found, score = block_top(queries.reshape(-1, size), query_ids, block.reshape(-1, size), ids, k)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[row]), pa.array(found), pa.array(score)], ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInArrow(run, "query_id long, vec_id long, score long").withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
