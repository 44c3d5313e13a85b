"""Token ids of a corpus as Huffman-coded files.

A folder holds ``codes`` (one row with the code length of every id) and ``blocks``. A
block row has the coded ids of neighbouring documents, the bit offset of every 64th id,
and the documents' ids and lengths, so each block can be read alone. Blocks are in
ascending order of document id over ``part`` and ``block``.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tokenizers
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.llm.frames import map_slices, shared_bytes, stored
from fleetpulse.llm.huffman import Code, code_lengths
from fleetpulse.llm.word_cache import WordCache

BLOCK_IDS = 250_000
_MARKS = re.compile(rb"([a-z])([.,;:!?#$%&*])")


@lru_cache(maxsize=1)
def _tokenizer(content: bytes) -> WordCache:
    library = tokenizers.Tokenizer.from_str(content.decode())
    between, mark = next(((i, t.content) for i, t in library.get_added_tokens_decoder().items() if t.special), (None, None))

    def encode_each(words: list[bytes]) -> list[bytes]:
        return [array("I", x.ids).tobytes() for x in library.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)]

    def encode(words: list[bytes]) -> list[bytes]:
        """Encode 200 words in one text, with a special token behind each, which costs less than 200 texts."""
        if mark is None or any(mark[:2].encode() in w for w in words):
            return encode_each(words)
        found = []
        texts = [(b"".join(w + mark.encode() for w in words[i: i + 200])).decode() for i in range(0, len(words), 200)]
        for text in library.encode_batch_fast(texts, add_special_tokens=False):
            ids = np.array(text.ids, "<u4")
            raw, start = ids.tobytes(), 0
            for end in np.flatnonzero(ids == between).tolist():
                found.append(raw[4 * start: 4 * end])
                start = end + 1
        return found

    return WordCache(encode, 1_000_000)      # words of 47 MB of text: 262 s a GB to learn instead of 306


def _words(text: str) -> list[bytes]:
    """Cut a text where the tokenizer cuts it too, so that few different words remain.

    It ignores case and white space, and a mark after a letter starts a new token. Texts
    that may hold one of its special tokens keep their case.
    """
    raw = text.encode("utf-8", "replace")
    return _MARKS.sub(rb"\1 \2", raw if b"<|" in raw else raw.lower()).split()


def token_ids(docs: DataFrame, tokenizer_path: str, end_id: int, text_column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Encode whole texts; returns the id column, ``n``, ``packed``, the compressed ids, and ``counts``.

    ``counts`` is null but for one row of each slice of rows, which holds how often every id
    occurs in the slice, so that ids are counted without reading them again.

    The tokenizer must drop white space, as word-level byte-pair models do: then each word
    can be encoded once for all its uses. A null text counts as empty. ``end_id`` follows
    every document.
    """
    content = shared_bytes(docs.sparkSession, tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()
    texts = docs.select(id_column, F.coalesce(text_column, F.lit("")).alias("_text"))

    def encoded(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = [_words(text) for text in batch.column(1).to_pylist()]
        cache = _tokenizer(content.value)
        cache.learn(words)
        ids = [b"".join(map(cache.__getitem__, w)) + end for w in words]
        press = zstandard.ZstdCompressor(level=1)
        flat = np.frombuffer(b"".join(ids), "<u4")
        wide = 2 if flat.max() < 1 << 16 else 4
        packed = [press.compress(_planes(x, wide)) for x in ids]
        seen = np.bincount(flat)
        used = np.flatnonzero(seen)
        counts = [np.stack([used, seen[used]]).astype("<i8").tobytes(), *[None] * (len(ids) - 1)]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(packed, pa.binary()), pa.array(counts, pa.binary())],
                                          names=[id_column, "n", "packed", "counts"])

    return map_slices(texts, encoded, f"`{id_column}` {texts.schema[0].dataType.simpleString()}, n long, packed binary, counts binary")


def _planes(ids: bytes, wide: int) -> bytes:
    """First, second and further bytes of all ids behind each other, which compress better; ``wide`` of the four bytes are used."""
    return np.frombuffer(ids, np.uint8).reshape(-1, 4).T[:wide].tobytes()


def _unpacked(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(-1, n)
    return np.ascontiguousarray(planes.T).view(f"<u{len(planes)}").ravel()


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, text_column: str = "text", id_column: str = "doc_id") -> None:
    """Write the ids of all documents to a folder, in ascending order of document id, null first."""
    spark = docs.sparkSession
    ids = stored(token_ids(docs, tokenizer_path, end_id, text_column, id_column), "token-ids")

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for seen, n in (np.frombuffer(x, "<i8").reshape(2, -1) for x in batch.column(0).to_pylist()):
                total = np.pad(total, (0, max(0, int(seen[-1]) + 1 - len(total))))
                total[seen] += n
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], names=["id", "n"])

    counts = ids.select("counts").filter("counts is not null").mapInArrow(counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()  # one row for each id of the vocabulary
    table = np.zeros(1 + max([r["id"] for r in counts], default=0), np.int64)
    for row in counts:
        table[row["id"]] = row["n"]
    lengths = code_lengths(table)
    spark.createDataFrame([(bytearray(lengths.tobytes()),)], "lengths binary").write.parquet(f"{path}/codes")
    shared = spark.sparkContext.broadcast(lengths)

    def coded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, part, block, names, found, size = Code(shared.value), TaskContext.get().partitionId(), 0, [], [], 0

        def finished() -> pa.RecordBatch:
            bits, checkpoints = code.encode(np.concatenate(found))
            return pa.RecordBatch.from_pylist([{"part": part, "block": block, "docs": names, "sizes": [len(x) for x in found],
                                                "checkpoints": checkpoints.tobytes(), "bits": bits}], kind)

        kind = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("docs", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
                          ("checkpoints", pa.binary()), ("bits", pa.binary())])
        for batch in batches:
            for name, n, packed in zip(*(batch.column(i).to_pylist() for i in range(3))):
                names.append(name)
                found.append(_unpacked(packed, n))
                size += len(found[-1])
                if size >= BLOCK_IDS:
                    yield finished()
                    block, names, found, size = block + 1, [], [], 0
        if found:
            yield finished()

    order = [F.col(id_column).asc_nulls_first(), F.col("n"), F.xxhash64("packed")]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids.repartitionByRange(parts, *order).sortWithinPartitions(*order).select(F.col(id_column).cast("long"), "n", "packed").mapInArrow(
        coded, "part int, block int, docs array<long>, sizes array<long>, checkpoints binary, bits binary").write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """Read every document back: its id, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``."""
    row = spark.read.parquet(f"{path}/codes").first()
    shared = spark.sparkContext.broadcast(np.frombuffer(bytes(row["lengths"]), np.uint8))
    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = blocks.select("part", "block", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("_n"))
    parts = sizes.groupBy("part").agg(F.sum("_n").alias("_all"))        # one row for each written file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_in", F.coalesce(F.sum("_n").over(within), F.lit(0))).join(
        parts.withColumn("_before", F.coalesce(F.sum("_all").over(before), F.lit(0))), "part").select(
        "part", "block", (F.col("_in") + F.col("_before")).alias("first"))

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(shared.value)
        for batch in batches:
            for block in batch.to_pylist():
                ends = np.cumsum([0, *block["sizes"]])
                ids = code.decode(block["bits"], np.frombuffer(block["checkpoints"], np.uint32), int(ends[-1]))
                yield pa.RecordBatch.from_arrays([
                    pa.array(block["docs"], pa.int64()), pa.array(ends[:-1] + block["first"], pa.int64()), pa.array(np.diff(ends), pa.int64()),
                    pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())], names=[id_column, "start", "n_tokens", "ids"])

    return blocks.join(starts, ["part", "block"]).select("docs", "sizes", "checkpoints", "bits", "first").mapInArrow(
        decoded, f"`{id_column}` long, start long, n_tokens long, ids binary")
