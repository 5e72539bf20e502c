"""Each corpus operator applied to a whole table with production settings.

Every function takes ``(spark, source_dir)``; ``source_dir`` holds the tables as ``<name>.parquet``.
Vocabulary files come from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .fertility import judge, measures
from .grades import fit_grades, graded
from .lexical import ranked
from .mixing import mix_sources
from .neighbours import nearest
from .packing import pack_documents
from .passages import without_repeats
from .secret_scan import FORMS, secret_spans, spelled
from .shards import even_tree, shard_of, with_slots
from .similar import similar_documents
from .token_counts import token_count
from .toxicity import fit_toxicity, toxicity
from .storage import stored
from .words import word_count


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 512 tokens."""
    tokens = token_count(F.col("text"), vocabulary("byte_bpe_50k.json"))
    return (documents(spark, source_dir)
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    tokens.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > 512))


def pack_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document packed into sequences of at most 4096 tokens, with a checksum of each piece's ids."""
    packed = pack_documents(documents(spark, source_dir), vocabulary("word_bpe_49k.json"), end_id=2)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def repeating_weights(sources: list[str | None]) -> list[float]:
    """3, 1, 2 and again from the start."""
    return [(3, 1, 2)[i % 3] for i in range(len(sources))]


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words each document gives to a mix of all sources that holds 150% of all words."""
    mixed = mix_sources(documents(spark, source_dir), word_count(F.col("text")), repeating_weights, share=1.5)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in 8 equal shards, and its shard once a ninth has been added."""
    docs, content = documents(spark, source_dir), F.coalesce("text", F.lit("")).cast("binary")
    dealt = docs.select("doc_id", (F.octet_length(content).cast("long") + 1).alias("size"),
                        F.crc32(content).alias("text_crc32"), F.lit("key").alias("law"),
                        shard_of(F.col("doc_id"), even_tree(8)).alias("shard"),
                        shard_of(F.col("doc_id"), even_tree(9)).alias("grown_shard"))
    return with_slots(dealt, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plain measures of each document and whether it keeps to its language's tokeniser bands."""
    measured = documents(spark, source_dir).select(
        "doc_id", "lang", measures(F.col("text"), vocabulary("piece_bpe_32k.model")).alias("measures"))
    return judge(stored(measured)).select(
        "doc_id", *(f"measures.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        "base_failed", "kept")


def scan_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document holds secrets: counts and a digest of the known forms, and every span."""
    scanned = documents(spark, source_dir).select("doc_id", secret_spans(F.col("text")).alias("found"))
    of = lambda *kinds: F.filter("found", lambda span: span["kind"].isin(*kinds))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in FORMS]
    return scanned.select("doc_id", *counts, F.sha2(spelled(of(*FORMS)), 256).alias("base_sha256"),
                          spelled(F.col("found")).alias("spans"))


def grade_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected grade of each document (0 toxic, 1 poor, 2 good) and whether it is probably good."""
    docs, labels = documents(spark, source_dir), spark.read.parquet(f"{source_dir}/labels.parquet")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    model = fit_grades(docs.join(labels.select("doc_id", grade.alias("grade")), "doc_id"), levels=3)
    return (docs.select("doc_id", graded(F.col("text"), model, at_least=2).alias("g"))
            .select("doc_id", "g.*", (F.col("g.tail_probability") >= 0.5).alias("kept")))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 nearest vectors, by cosine, of every fiftieth."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return nearest(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def similar_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents linked by sharing three quarters of their five-word shingles."""
    return similar_documents(documents(spark, source_dir)).withColumnRenamed("component", "component_id")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document that lie in passages seen before, and a digest of the rest."""
    rest = without_repeats(documents(spark, source_dir))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def search_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents that best match the terms of each benchmark item."""
    return ranked(documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"), k=20)


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is toxic. A fifth of the labels, held out by the crc32 of the id, isn't learned from."""
    docs, labels = documents(spark, source_dir), spark.read.parquet(f"{source_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_toxicity(docs, labels.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
