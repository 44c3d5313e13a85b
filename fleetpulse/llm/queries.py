"""The corpus operators applied to the tables of a data folder; each returns one row per input row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import (alignment, languages, line_rules, merkle, mixing, near_duplicates, pieces, secret_scan, sharding, token_files,
                            toxicity, vector_duplicates, weak_quality)
from fleetpulse.session import run_folder
from fleetpulse.sources.tables import documents, read_table

SHARDS = 8
END_ID = 2
TOXIC_FROM = 0.7


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document from weak labels, and whether it is good enough to keep."""
    docs = documents(spark, data_dir)
    return weak_quality.score_quality(docs, weak_quality.learn_quality(docs))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return near_duplicates.near_duplicates(documents(spark, data_dir), percent=85).drop("group_key")


def line_quality_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of repeated and odd text in every document, and a verdict from its labelled lines."""
    docs = documents(spark, data_dir)
    return line_rules.line_quality(docs, line_rules.learn_line_field(docs, read_table(spark, data_dir, "labels")))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings that point the same way."""
    return vector_duplicates.near_vectors(read_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, towards the target of its source."""
    mixed = mixing.mix_sources(documents(spark, data_dir))
    return mixed.withColumn("taken", F.col("size") * F.col("copies"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, by a hash of its id."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, data_dir).select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                             F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    return sharding.assign_shards(rows, "doc_id", SHARDS, ["doc_id", "size", "text_crc32"]).withColumn("slot", F.col("slot").cast("long"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by base kind, a digest of the base spans, and all spans."""
    found = secret_scan.find_secrets(documents(spark, data_dir).select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["rank"] < len(secret_scan.BASE_KINDS))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, secret_scan.BASE_KINDS), F.sha2(secret_scan.span_text(base), 256).alias("base_sha256"),
                        secret_scan.span_text(F.col("secrets")).alias("spans"))


def piece_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's piece ids, and the digest of the text they decode to."""
    model = _tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    decoded = pieces.decode_pieces(pieces.encode_pieces(documents(spark, data_dir), model), model)
    return decoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("piece_ids", ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Language of every document, learnt from three quarters of them; the rest is held out to measure accuracy."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
    vocabulary = languages.public_vocabulary(_tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    model = languages.learn_languages(docs.filter(~held_out), vocabulary)
    return languages.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_file_rows(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents' token ids to files, read them back, and return place and checksum of each document."""
    path = run_folder(spark, "token-files")
    token_files.write_token_files(documents(spark, data_dir), path, _tokenizer_file("word_bpe_49k.json", tokenizer_dir), END_ID)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def merkle_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests that prove every document, and whether copies with a changed character count are found out."""
    docs = documents(spark, data_dir)
    fields = ("doc_id", "source", "lang", "n_chars", "text")
    changed = [F.col(c) if c != "n_chars" else F.col(c).cast("decimal(20,0)") + 1 for c in fields]
    tampered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, merkle.row_digest(*changed))
    proven = merkle.merkle_manifest(docs.withColumn("_tampered", tampered), fields, keep=("doc_id", "_tampered"))
    back = merkle.folded(F.coalesce("_tampered", "leaf"), F.col("witness"))
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("witness")), 256).alias("proof_sha256"),
                         back.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document under two tokenizers, aligned, with the corpus-wide support of their links."""
    aligned = alignment.align_tokens(documents(spark, data_dir), _tokenizer_file("byte_bpe_50k.json", tokenizer_dir),
                                     _tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.with_support(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of two thirds of them; the rest is held out to measure accuracy."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = toxicity.learn_toxicity(docs.filter(~held_out), read_table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                                       (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "terms")
