"""Near-duplicate texts: fast similarity sketches, banding and exact verification.

Texts are compared as sets of five-word shingles and linked at a Jaccard similarity
of 0.85 or more, or another limit that the caller sets. Sketches only choose which texts are compared; every link is
confirmed on the full sets.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.components import connected_components
from fleetpulse.llm.frames import map_slices, stored
from fleetpulse.llm.shingles import mixed, shingle_set

ROWS = 8                     # coordinates in a band
MISSED = 3e-6                # chance that a pair right at the limit shares no band
PERCENT = 85
BLOCK_TEXTS, BLOCK_SHINGLES = 96, 2_000_000
_VALUE = np.uint64(16)       # low bits dropped from a hash to make room for the round number


def band_count(percent: int) -> int:
    """Bands that find a pair of this similarity but for a chance of 3e-6: 40 at 85 percent, 70 at 80."""
    return math.ceil(math.log(MISSED) / math.log1p(-(min(percent, 99) / 100) ** ROWS))


def fast_sketch(shingles: np.ndarray, size: int = band_count(PERCENT) * ROWS) -> np.ndarray:
    """Sketch whose coordinates agree between two sets with the probability of their similarity.

    In each of the first ``size`` rounds every shingle falls into one hashed bin with a
    hashed value, and a bin keeps its least (round, value). In the rounds after those,
    round ``size + i`` puts all shingles into bin ``i``, so no bin can stay empty.
    Later rounds never beat earlier ones; work stops once all bins are filled.
    """
    bins = np.full(size, np.uint64(0xFFFFFFFFFFFFFFFF))
    step = max(1, 2048 // len(shingles))
    for start in range(0, 2 * size, step):
        rounds = np.arange(start, min(start + step, 2 * size), dtype=np.uint64)
        values = mixed(shingles[None, :] + mixed(rounds + np.uint64(1))[:, None])
        places = np.where(rounds[:, None] < size, values % np.uint64(size), rounds[:, None] - np.uint64(size))
        np.minimum.at(bins, places.ravel().astype(np.int64),
                      ((rounds[:, None] << np.uint64(48)) | (mixed(values) >> _VALUE)).ravel())
        if bins.max() >> np.uint64(48) < 2 * size:
            return bins
    return bins


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One key for each band of neighbouring coordinates."""
    rows = sketch.reshape(-1, ROWS)
    keys = np.arange(1, len(rows) + 1, dtype=np.uint64)
    for column in range(ROWS):
        keys = mixed(keys + rows[:, column])
    return keys


def _sketched(batch: pa.RecordBatch, carried: int, bands: int) -> pa.RecordBatch:
    sets, sizes, keys = [], [], []
    for text in batch.column(carried).to_pylist():
        shingles = shingle_set(text)
        sizes.append(len(shingles))
        sets.append(set_id(shingles))
        keys.append(band_keys(fast_sketch(shingles, bands * ROWS)).view(np.int64) if len(shingles) else None)
    return pa.RecordBatch.from_arrays(
        [*batch.columns[:carried], pa.array(sets, pa.int64()), pa.array(sizes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
        names=[*batch.schema.names[:carried], "set_id", "n_shingles", "bands"])


def _candidate_families(sketches: DataFrame) -> DataFrame:
    """Texts that may be linked, as ``set_id, family``: components over shared band keys."""
    bands = sketches.filter("set_id is not null").select("set_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last")).filter("first < last")
    return connected_components(bands.join(shared, "band").select(F.col("set_id").alias("a"), F.col("first").alias("b")))


def linked_pairs(sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Pairs of positions that connect all sets with 100 * intersection >= percent * union.

    Two such sets share one of their rarest few shingles, so a set whose rarest ones
    occur nowhere else is settled without a comparison. For the others, the postings
    of their shingles count the intersections with all sets at once.
    """
    sizes = np.array([len(x) for x in sets])
    owners = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    heads = np.append(True, shingles[1:] != shingles[:-1])
    del shingles                # blocks hold millions of shingles: what is no longer needed goes at once
    counts = np.diff(np.append(np.flatnonzero(heads), len(heads))).astype(np.int32)
    ids = np.empty(len(heads), np.int32)
    ids[order] = np.cumsum(heads, dtype=np.int32) - 1
    postings = owners[order]
    del order, heads
    starts = np.concatenate([[0], np.cumsum(sizes)])
    rarest_first = np.lexsort((counts[ids], owners))
    place = np.concatenate([np.arange(n, dtype=np.int32) for n in sizes.tolist()])
    needed = (percent * sizes + 99) // 100
    live = np.unique(owners[(place <= (sizes - needed)[owners]) & (counts[ids[rarest_first]] > 1)])
    del rarest_first, place
    ends = np.cumsum(counts)
    parent = list(range(len(sets)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    links = []
    for one in live.tolist():
        mine = ids[starts[one]: starts[one + 1]]
        mine = mine[counts[mine] > 1]
        lengths = counts[mine]
        at = np.repeat(ends[mine] - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
        common = np.bincount(postings[at], minlength=len(sets))
        for other in np.flatnonzero(100 * common >= percent * (sizes + sizes[one] - common)).tolist():
            if (x := root(one)) != (y := root(other)):
                parent[max(x, y)] = min(x, y)
                links.append((one, other))
    return links


def set_id(shingles: np.ndarray) -> int | None:
    """Signed 64-bit digest of a shingle set, null for the empty set."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63 if len(shingles) else None


def _verified(group: pa.Table, percent: int) -> pa.Table:
    sets = {}
    for wanted, text in zip(group.column("set_id").to_pylist(), group.column("text").to_pylist()):
        if wanted not in sets and set_id(shingles := shingle_set(text)) == wanted:  # ids may repeat with other texts
            sets[wanted] = shingles
    names = list(sets)
    found = linked_pairs(list(sets.values()), percent) if len(sets) > 1 else []
    return pa.table({"a": pa.array([names[x] for x, _ in found], pa.int64()), "b": pa.array([names[y] for _, y in found], pa.int64())})


def _links(docs: DataFrame, sketches: DataFrame, id_column: str, text_column: str, percent: int) -> DataFrame:
    """Verified links between distinct shingle sets.

    A family is compared within blocks: up to 96 texts need one block; a larger family
    is cut into k parts and every two parts meet in one task. k follows the number of
    shuffle partitions and, beyond that, the memory that a block may take.
    """
    families = stored(_candidate_families(sketches), "families")
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = max(2, round((4 * tasks) ** 0.5))
    members = (sketches.filter("set_id is not null").groupBy("set_id")
               .agg(F.min(id_column).alias("_id"), F.max("n_shingles").alias("_n"))
               .join(families.withColumnRenamed("node", "set_id"), "set_id"))
    sizes = members.groupBy("component").agg(F.count("*").alias("_texts"), F.sum("_n").alias("_shingles"))
    parts = F.greatest(F.least(F.ceil(F.col("_texts") / BLOCK_TEXTS), F.lit(spread)), F.ceil(F.col("_shingles") / BLOCK_SHINGLES))
    placed = members.join(sizes.select("component", parts.cast("int").alias("_parts")), "component").withColumn(
        "_part", F.pmod("set_id", "_parts").cast("int"))
    texts = docs.select(F.col(id_column).alias("_doc"), F.col(text_column).cast("binary").alias("text"))
    found = texts.join(placed.hint("shuffle_hash"), F.col("_doc").eqNullSafe(F.col("_id")))
    own = F.col("_part")
    cells = F.when(F.col("_parts") == 1, F.array(F.struct(own.alias("low"), own.alias("high")))).otherwise(
        F.transform(F.filter(F.sequence(F.lit(0), F.col("_parts") - 1), lambda x: x != own),
                    lambda x: F.struct(F.least(x, own).alias("low"), F.greatest(x, own).alias("high"))))
    blocks = found.select("set_id", "text", "component", F.explode(cells).alias("cell"))
    return blocks.groupBy("component", "cell.low", "cell.high").applyInArrow(
        lambda group: _verified(group, percent), "a long, b long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    carry: tuple[str, ...] = (), percent: int = PERCENT) -> DataFrame:
    """Group texts whose shingle sets are similar to at least ``percent``, one row per document.

    Returns the id column, the ``carry`` columns, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links), ``kept`` (the row has that id) and ``group_key``
    (the same for all rows of a group, null for a text without words).

    Null texts and texts without words link with nothing. Rows with equal texts share a
    group whatever their ids; a null id counts only when its group has no other.
    """
    texts = docs.select(id_column, *carry, F.col(text_column).cast("binary").alias("_text"))
    fields = [texts.schema[c] for c in (id_column, *carry)]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    carried, bands = len(fields), band_count(percent)
    sketches = stored(map_slices(texts, lambda batch: _sketched(batch, carried, bands),
                                 f"{schema}, set_id long, n_shingles long, bands array<long>"), "sketches")
    groups = connected_components(_links(docs, sketches, id_column, text_column, percent))
    rows = stored(sketches.drop("bands").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "group_key", F.coalesce("component", "set_id")).drop("component", "set_id"), "grouped")
    # Both sides are plain tables, so that the join can split a large group.
    least = stored(rows.filter("group_key is not null").groupBy("group_key").agg(F.min(id_column).alias("_least")), "least-ids")
    return rows.join(least, "group_key", "left").withColumn(
        "component_id", F.when(F.col("group_key").isNull(), F.col(id_column)).otherwise(F.col("_least"))).select(
        id_column, *carry, "n_shingles", "component_id",
        F.col(id_column).eqNullSafe(F.col("component_id")).alias("kept"), "group_key")
