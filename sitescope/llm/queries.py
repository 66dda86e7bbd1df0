"""Each corpus operator applied to its whole table, with one digest row per input row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import min_hash, mixing, nearest, pieces, quality, shingle_join, suffix_tree, token_files, toxicity, web_archive
from . import personal_data as personal_data_search
from .store import new_folder


#: File names below the tokenizer folder.
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_MODEL = "byte_bpe_50k.json"


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document and whether it passes the quality rules.

    ``base_failed`` marks texts that are too short or repeat themselves; the other
    rules of the table decide on the rest.
    """
    q = F.col("quality")
    failed = (q["n_words"] < 10) | (100 * q["n_repeat_words"] > 20 * q["n_words"])
    return quality.assess(table(spark, folder, "documents")).select(
        "doc_id", *[q[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                            "n_repeat_words")],
        failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"),
        *[q[c].alias(c) for c in ("symbol_ratio", "upper_share", "stop_share")])


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near-duplicates, named by its smallest doc_id."""
    return shingle_join.similar_groups(table(spark, folder, "documents")).withColumnRenamed(
        "component", "component_id")


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of texts that are nearly equal, and whether it stands for the group."""
    return min_hash.similar_groups(table(spark, folder, "documents")).select(
        "doc_id", "n_shingles", F.col("component").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("component")).alias("kept"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts by kind, and the spans as text and digest."""
    found = personal_data_search.find_personal_data(
        table(spark, folder, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", x["kind"], x["start"], x["end"])), ",")
    return found.select(
        "doc_id", *[F.size(F.filter("base", lambda x: x["kind"] == k)).cast("long").alias(f"n_{k}")
                    for k in personal_data_search.KINDS],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that fill the token budget of each domain, language and source."""
    taken = mixing.mix_sources(table(spark, folder, "documents"))
    return taken.select("row.doc_id", "path.*", "epoch", "tokens")


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of each document and whether they decode to its text."""
    return pieces.encode_documents(table(spark, folder, "documents"), tokenizer_file(PIECE_MODEL))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learnt from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    sample = toxicity.labelled_sample(docs.filter(~held_out), table(spark, folder, "labels"))
    return toxicity.score_texts(docs, toxicity.fit(*sample)).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors most like each fiftieth one."""
    return nearest.top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document's ids, read back from the token files."""
    path = new_folder(spark, "tokens")
    token_files.write_tokens(table(spark, folder, "documents"), path, tokenizer_file(BYTE_MODEL))
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Type, size and digest of each page's record, read back from the archives."""
    path = new_folder(spark, "archives")
    web_archive.write_archives(table(spark, folder, "pages"), path)
    return web_archive.read_pages(spark, path)


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a suffix tree learnt from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return suffix_tree.score_texts(table(spark, folder, "documents"), ~held_out).withColumn(
        "held_out", ~F.col("learnt")).drop("learnt")
