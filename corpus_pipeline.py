"""A training corpus from raw documents: filter, deduplicate, mask secrets, mix and encode.

``STAGES`` lists the steps in order. Each takes a session, the documents that the step
before it kept, and the data folder; ``run`` applies them all and writes every step's
result to the shared checkpoint folder, from which the next one reads.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import line_rules, mixing, near_duplicates, pieces, secret_scan
from fleetpulse.llm.frames import stored
from fleetpulse.sources.tables import documents, read_table

SIMILAR_PERCENT = 80


def _row_hash(docs: DataFrame) -> Column:
    """Tells rows apart that share an id; rows equal in every column count as one row repeated."""
    return F.xxhash64(*docs.columns).alias("_row")


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or consist mostly of boilerplate lines."""
    field = line_rules.learn_line_field(docs, read_table(spark, sf_dir, "labels"))
    judged = line_rules.line_quality(docs.select(F.struct("*").alias("row")), field, "row.text", keep=("row",))
    return judged.filter("kept").select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep of each group of near-duplicates the document with the smallest id; texts without words stay."""
    grouped = near_duplicates.near_duplicates(docs.select("doc_id", "text", _row_hash(docs)), carry=("_row",), percent=SIMILAR_PERCENT)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_row"))
    winners = grouped.filter("group_key is not null").groupBy("group_key").agg(first.alias("w")).select(
        F.col("w.doc_id").alias("_id"), F.col("w._row").alias("_row"))
    keyed = docs.withColumn("_row", _row_hash(docs))
    stay = keyed.join(winners.hint("shuffle_hash"), (keyed["_row"] == winners["_row"]) & keyed["doc_id"].eqNullSafe(winners["_id"]), "left_semi")
    wordless = ~F.coalesce(F.regexp_like("text", F.lit(r"[^\x20\x09-\x0D]")), F.lit(False))
    return stay.dropDuplicates(["_row", "doc_id"]).drop("_row").unionByName(docs.filter(wordless))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts and count their characters again."""
    found = secret_scan.find_secrets(docs.select("text", F.struct("*").alias("row")))
    clean = F.col("row").withField("text", secret_scan.masked(F.col("text"), F.col("secrets")))
    return found.select(clean.withField("n_chars", F.length(clean["text"]).cast("long")).alias("row")).select("row.*")


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that every source comes near its share of the words."""
    mixed = mixing.mix_sources(docs.select("doc_id", "text", "source", _row_hash(docs)), keep=("doc_id", "_row"))
    copies = mixed.groupBy("doc_id", "_row").agg(F.sum("copies").alias("_copies")).filter("_copies > 0").withColumnRenamed("doc_id", "_id")
    keyed = docs.withColumn("_row", _row_hash(docs)).dropDuplicates(["_row", "doc_id"])
    taken = keyed.join(copies.withColumnRenamed("_row", "_same"), (F.col("_row") == F.col("_same")) & F.col("doc_id").eqNullSafe(F.col("_id")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).select(*docs.columns)


def encode_corpus(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as piece ids and check that they decode to the same text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    # Stored in between, so that a task needs one Python worker at a time and not one for each direction.
    encoded = stored(pieces.encode_pieces(docs, model, keep=("doc_id", "lang", "source", "text")), "piece-ids")
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return pieces.decode_pieces(encoded, model).select("doc_id", "lang", "source", "piece_ids", same.alias("decodes_to_text"))


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_to_targets),
    ("piece ids", encode_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
