"""Prepares a corpus for training: judge, deduplicate, redact, mix and pack its documents.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame, which is written as Parquet and
read again as the next stage's documents. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.fertility import judge, measures
from triplake.llm.mixing import mix_sources
from triplake.llm.packing import pack_documents
from triplake.llm.queries import repeating_weights, vocabulary
from triplake.llm.secret_scan import redacted, secret_spans
from triplake.llm.similar import SMALL, similar_documents
from triplake.llm.storage import stored
from triplake.llm.words import word_count
from triplake.session import work_dir


def whole() -> Column:
    """All columns as one, which keeps them apart from those that a stage adds."""
    return F.struct("*").alias("row")


def well_formed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the plain rules and their language's tokeniser bands."""
    # Stored, as the judging reads the measures twice.
    measured = stored(docs.select(whole(), F.col("lang"), measures(F.col("text"), vocabulary("piece_bpe_32k.model")).alias("measures")))
    return judge(measured).filter("kept").select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One row of each group of similar documents: that of the smallest id, null ids last. Texts without words all stay."""
    place = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", F.xxhash64(*docs.columns).alias("content"))
    placed = docs.select(whole(), F.col("text"), place.alias("place"))
    groups = stored(similar_documents(placed, "place").filter("n_shingles > 0").groupBy("place")
                    .agg((F.min("component") == F.col("place")).alias("first"), F.count("*").alias("times"))
                    .filter("not first or times > 1").select("place", "first"))
    marks = F.broadcast(groups) if 4 * groups.count() <= SMALL else groups  # each as large as four names
    equal = placed.join(marks.filter("first"), "place", "left_semi").dropDuplicates(["place"])
    return placed.join(marks, "place", "left_anti").unionByName(equal).select("row.*")


def without_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with secrets masked."""
    found = docs.select(whole(), secret_spans(F.col("text")).alias("spans"))
    masked = found.select("row", redacted(F.col("row.text"), F.col("spans")).alias("masked"))
    new = {"text": F.col("masked"), "n_chars": F.length("masked").cast(docs.schema["n_chars"].dataType)}
    return masked.select(*(new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))


def mixed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them. Rows of one id are taken together."""
    mix = mix_sources(docs, word_count(F.col("text")), repeating_weights).filter("copies > 0")
    mix = mix.select(F.col("doc_id").alias("id"), F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    return docs.select(whole()).join(mix, F.col("row.doc_id").eqNullSafe(F.col("id"))).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Training sequences of token ids."""
    # Workers still hold what earlier stages remember, so they keep fewer words than packing alone would.
    return pack_documents(docs, vocabulary("word_bpe_49k.json"), end_id=2, remembered=150_000)


STAGES = [
    ("quality rules", well_formed),
    ("near duplicates", without_copies),
    ("secrets", without_secrets),
    ("mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the table ``documents``. What each returns is stored in the shared folder."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(os.path.join(source_dir, "documents.parquet"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
