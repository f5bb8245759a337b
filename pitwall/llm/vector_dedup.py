"""Near-copies among embedding vectors, found by sorting.

Each pass gives every vector a code of random-hyperplane bits and sorts by it, which brings
similar vectors close together. Vectors within a window of the order are compared, and the
pairs of all passes are united. The members of each group so found are then compared with one
another, which finds the links between vectors that never stood close in any order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.tables import components, local_roots, meeting, pair_blocks, stored

RUN = 1024
BLOCK = 2048
#: Passes over small tables. Real vectors crowd together more than random ones.
PASSES = 16


def pass_count(rows: int, window: int, similarity: float, recall: float) -> int:
    """How many passes bring a pair at ``similarity`` within ``window`` places in one of them, with
    a chance of at least ``recall``.

    Two vectors stand so close once their codes share the first bits that leave ``window`` of
    ``rows`` vectors. They share a bit with a chance that depends on the angle between them.
    """
    if rows <= window:
        return PASSES
    bit = 1 - math.acos(max(-1.0, min(similarity, 1.0))) / math.pi
    chance = bit ** math.log2(rows / window)
    return PASSES if chance >= recall else max(PASSES, math.ceil(math.log(1 - recall) / math.log1p(-chance)))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(float)


def _units(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # else tiny or huge values vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _codes(passes: int, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 2 ** np.arange(bits, dtype=np.int64)[::-1]
        for batch in batches:
            dims = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
            for d in np.unique(dims):
                part = batch.filter(pa.array(dims == d))
                rows = _units(_matrix(part.column(1)))
                planes = np.random.default_rng(d).normal(size=(passes, d, bits))
                codes = np.stack([(rows @ p > 0) @ weights for p in planes], axis=1)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(np.full(len(rows), d, np.int32)),
                    pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * passes,
                                             pa.array(codes.ravel()))], ["class_id", "dims", "codes"])
    return run


def _near_in_order(similarity: float, window: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        place = table["place"].to_numpy()
        order = np.argsort(place)
        place, ids = place[order], table["class_id"].to_numpy()[order]
        rows = _units(_matrix(table["vector"]))[order]
        linked = (rows @ rows.T >= similarity) & (np.abs(place[:, None] - place[None, :]) <= window)
        roots = local_roots(linked)
        return pa.table({"a": ids, "b": ids[roots]}).filter(pa.array(roots != np.arange(len(ids))))
    return run


def _count_links(similarity: float):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        ids, copies, own = (table[c].to_numpy() for c in ("class_id", "copies", "own_block"))
        rows = _units(_matrix(table["vector"]))
        linked = (rows @ rows.T >= similarity) & meeting(own, key[1].as_py(), key[2].as_py())
        return pa.table({"class_id": ids, "links": (linked @ copies).astype(np.int64)})
    return run


def _placed(codes: DataFrame) -> DataFrame:
    """Rows (pass, dims, code, class_id) with ``place``, their number in that order.

    The sorted table is stored, and the numbers come from the sizes of its partitions.
    """
    ordered = stored(codes.orderBy("pass", "dims", "code", "class_id")
                     .withColumn("_id", F.monotonically_increasing_id())
                     .selectExpr("*", "shiftright(_id, 33) part", "_id & 8589934591 nth"), "order")
    sizes = ordered.groupBy("part").agg(F.count("*").alias("n"))  # one row per partition
    before = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return ordered.join(F.broadcast(starts), "part").withColumn("place", F.col("start") + F.col("nth"))


def vector_links(vectors: DataFrame, similarity: float = 0.9, recall: float = 0.995, bits: int = 48,
                 window: int = 32) -> DataFrame:
    """Link vectors whose cosine is at least ``similarity``.

    Takes ``vec_id`` and ``embedding`` and ignores other columns. Returns one row per input row
    with an id: ``n_links`` (other vectors linked directly), ``component_id`` (the smallest id
    reachable by links) and ``kept`` (whether the vector is that one). Vectors that are null,
    empty or zero, or that hold a null or a value which isn't finite, link with nothing. Vectors
    of different lengths never link. Equal vectors are compared once.

    A pair is missed only if no pass brings it, or others that connect it, within ``window``
    places. The number of passes grows with the table, so that for vectors spread evenly a pair at
    ``similarity`` is met with a chance of at least ``recall``.
    """
    vectors = vectors.where("vec_id is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
    sound = F.expr("""coalesce(size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x)
        and abs(x) < double('infinity')) and exists(vector, x -> x <> 0), false)""")
    classes = stored(vectors.where(sound).groupBy("vector").agg(
        F.min("vec_id").alias("class_id"), F.count("*").alias("copies")), "vectors")

    passes = pass_count(classes.count(), window, similarity, recall)
    codes = (classes.select("class_id", "vector")
             .mapInArrow(_codes(passes, bits), "class_id long, dims int, codes array<long>")
             .select("class_id", "dims", F.posexplode("codes").alias("pass", "code")))
    # The first rows of a run also belong to the run before, so that no window is cut.
    runs = F.expr(f"""case when place % {RUN} < {window} then array(place div {RUN}, place div {RUN} - 1)
        else array(place div {RUN}) end""")
    near = (_placed(codes).select("class_id", "pass", "dims", "place", F.explode(runs).alias("run"))
            .join(classes.select("class_id", "vector"), "class_id")
            .groupBy("pass", "dims", "run").applyInArrow(_near_in_order(similarity, window), "a long, b long"))
    groups = stored(components(near), "groups")

    sizes = groups.groupBy("component").agg(F.count("*").alias("n"))
    members = groups.withColumnRenamed("node", "class_id").join(sizes, "component").join(classes, "class_id")
    links = (pair_blocks(members, F.col("n"), "class_id", BLOCK).groupBy("component", "cell_a", "cell_b")
             .applyInArrow(_count_links(similarity), "class_id long, links long")
             .groupBy("class_id").agg(F.sum("links").alias("links")))
    named = (classes.join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
             .join(links, "class_id", "left"))
    return (vectors.join(named, "vector", "left").select(
        "vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("component", "class_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("component_id") == F.col("vec_id")))
