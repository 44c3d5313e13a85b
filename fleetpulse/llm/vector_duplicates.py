"""Near-duplicate vectors: small-world graphs per shard, queried by all vectors, cosine verified."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.components import connected_components
from fleetpulse.llm.frames import stored
from fleetpulse.llm.small_world import SmallWorld

LEAST_COSINE = 0.9
RECALL = 0.99
SHARDS, QUERY_PARTS = 8, 8
SHARD_VECTORS = 250_000
AUDIT_VECTORS = 16_384       # drawn from all shards to test each graph


_GRAPH = pa.schema([("size", pa.int32()), ("shard", pa.int32()), ("beam", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary()),
                    ("heights", pa.list_(pa.int32())), ("links", pa.list_(pa.binary()))])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(1, keepdims=True)
    vectors = vectors / largest                      # keeps the squares of very small or large values in range
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _built(group: pa.Table, audit: pa.Table) -> pa.Table:
    """One graph as a row: ids, vectors and the links of all levels as bytes; ``audit`` has vectors of all shards."""
    if not group.num_rows:
        return _GRAPH.empty_table()
    vectors = _matrix(group.column("vector"))
    order = np.argsort(group.column("draw").to_numpy(), kind="stable")
    graph = SmallWorld.build(_unit(vectors[order]).astype(np.float32))
    audit = audit.sort_by("key")
    places = {key: at for at, key in enumerate(group.column("key").to_numpy()[order].tolist())}
    own = np.array([places.get(key, -1) for key in audit.column("key").to_pylist()], np.int64)
    asked = _unit(_matrix(audit.column("vector"))).astype(np.float32) if audit.num_rows else graph.vectors[:0]
    beam = graph.audited_beam(asked, own, LEAST_COSINE - 1e-4, RECALL)
    return pa.table({
        "size": group.column("size").slice(0, 1), "shard": group.column("shard").slice(0, 1), "beam": pa.array([beam], pa.int32()),
        "ids": pa.array([group.column("key").to_numpy()[order].tobytes()], pa.binary()),
        "vectors": pa.array([vectors[order].tobytes()], pa.binary()),
        "heights": pa.array([graph.heights], pa.list_(pa.int32())), "links": pa.array([[x.tobytes() for x in graph.links]], pa.list_(pa.binary()))})


def _met(queries: pa.Table, graphs: pa.Table) -> pa.Table:
    """Links between a part of the vectors and one shard's graph."""
    a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    if queries.num_rows and graphs.num_rows:
        row = graphs.to_pylist()[0]
        ids = np.frombuffer(row["ids"], np.int64)
        exact = _unit(np.frombuffer(row["vectors"], np.float64).reshape(len(ids), -1))
        graph = SmallWorld(exact.astype(np.float32), row["heights"], [np.frombuffer(x, np.int32).reshape(n, -1) for x, n in zip(row["links"], row["heights"])])
        names, asked = queries.column("key").to_numpy(), _unit(_matrix(queries.column("vector")))
        for at in range(0, len(names), 4096):
            part = asked[at: at + 4096]
            who, found = graph.within(part.astype(np.float32), LEAST_COSINE - 1e-4, row["beam"])
            for cut in range(0, len(who), 100_000):
                x, y = who[cut: cut + 100_000], found[cut: cut + 100_000]
                sure = np.einsum("nd,nd->n", part[x], exact[y]) >= LEAST_COSINE
                a.append(names[at: at + 4096][x[sure]])
                b.append(ids[y[sure]])
    return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})


def near_vectors(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Group vectors by links of a cosine of 0.9 or more, one row for each vector.

    Returns the id column, ``n_links`` (other rows linked directly), ``component_id`` (the
    smallest id reachable, itself included) and ``kept`` (the row has that id).

    Equal vectors are searched for once. Vectors that are null, empty or zero or hold a
    null or a value that is not finite link with nothing; vectors of different lengths
    never link. Equal ids with different vectors stay separate rows.
    """
    vector = F.col(vector_column).cast("array<double>")
    sound = F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)) & F.exists(vector, lambda x: x != 0)
    keyed = rows.select(id_column, vector.alias("vector"), F.when(sound, F.xxhash64(vector)).alias("key"))
    distinct = stored(keyed.filter("key is not null").groupBy("key").agg(F.first("vector").alias("vector"), F.count("*").alias("copies"))
                      .withColumn("size", F.size("vector")), "vectors")
    total = distinct.count()
    shards = max(SHARDS, -(-total // SHARD_VECTORS))
    placed = distinct.withColumn("draw", F.xxhash64("key")).withColumn("shard", F.pmod("draw", F.lit(shards)).cast("int"))
    every_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    audit = placed.filter(F.pmod(F.xxhash64("draw"), F.lit(1_000_000)) < 1e6 * AUDIT_VECTORS / max(1, total)).select("key", "vector", "size", every_shard)
    graphs = stored(placed.select("key", "vector", "size", "draw", "shard").groupBy("size", "shard").cogroup(audit.groupBy("size", "shard")).applyInArrow(
        _built, "size int, shard int, beam int, ids binary, vectors binary, heights array<int>, links array<binary>"), "graphs")
    every = F.explode(F.sequence(F.lit(0), F.lit(QUERY_PARTS - 1)))
    asked = placed.select("key", "vector", "size", F.pmod(F.shiftright("draw", 20), F.lit(QUERY_PARTS)).cast("int").alias("part"),
                          every_shard)
    met = asked.groupBy("size", "shard", "part").cogroup(graphs.withColumn("part", every).groupBy("size", "shard", "part")).applyInArrow(_met, "a long, b long")
    links = stored(met.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "vector-links")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    others = both.join(distinct.select(F.col("key").alias("b"), "copies"), "b").groupBy(F.col("a").alias("key")).agg(F.sum("copies").alias("_others"))
    groups = connected_components(links).withColumnRenamed("node", "key")
    told = distinct.select("key", "copies").join(others, "key", "left").join(groups, "key", "left").select(
        "key", (F.coalesce("_others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "key").alias("_group"))
    joined = keyed.select(id_column, "key").join(told, "key", "left")
    least = joined.filter("_group is not null").groupBy("_group").agg(F.min(id_column).alias("_least"))
    component = F.when(F.col("_group").isNull(), F.col(id_column)).otherwise(F.col("_least"))
    return joined.join(least, "_group", "left").select(id_column, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                                                       component.alias("component_id"), F.col(id_column).eqNullSafe(component).alias("kept"))
