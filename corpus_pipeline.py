"""A training corpus from raw documents: five stages, each written before the next reads it.

Each stage is ``stage(spark, docs, folder) -> DataFrame``. All but the last return the
columns that ``docs`` had.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import bpe, jobs, language, mixing, near_copies, repeated_spans
from rivulet.session import scratch_path
from rivulet.sources.tables import read_table


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns as ``whole``, so that no column meets an operator's own names."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c != "text"]).alias("whole"))


def _unpacked(docs: DataFrame, packed: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` out of ``whole``, with ``text`` and what has changed beside it."""
    changed = {"text": F.col("text")} | changed
    return packed.select(*[changed.get(c, F.col(f"whole.c{i}")).alias(c) for i, c in enumerate(docs.columns)])


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language and label the others with theirs.

    Null texts and texts without a letter have none; nor has any text if no row names a language.
    """
    found = language.identify_languages(_packed(docs), language.learn_languages(docs), keep=("text", "whole"))
    return _unpacked(docs, found.filter(F.col("lang_pred") != "und"), lang=F.col("lang_pred"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Different texts under one id are different documents. Rows that repeat both id and text
    stay once. Rows without an id all stay.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    if docs.filter("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("rows")).filter("rows > 1").isEmpty():
        return docs.join(_later_copies(docs), "doc_id", "left_anti").select(*columns)
    packed = _packed(docs).withColumn("text_hash", F.xxhash64("text"))
    named = packed.filter("doc_id is not null")
    ordered = named.select("doc_id", "text_hash").distinct().sort("doc_id", "text_hash")
    numbers = spark.createDataFrame(ordered.rdd.zipWithIndex().map(lambda r: (*r[0], r[1])), "doc_id long, text_hash long, number long")
    numbered = (named.dropDuplicates(["doc_id", "text_hash"]).join(numbers, ["doc_id", "text_hash"])
                .select(F.col("number").alias("doc_id"), "text", "whole").checkpoint())
    kept = numbered.join(_later_copies(numbered), "doc_id", "left_anti").select("text", "whole")
    return _unpacked(docs, kept.union(packed.filter("doc_id is null").select("text", "whole")))


def _later_copies(docs: DataFrame) -> DataFrame:
    """Ids of the documents that have a near copy with a smaller id."""
    return near_copies.near_copies(docs).filter(F.col("component_id") < F.col("doc_id")).select("doc_id").distinct()


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages of 50 words and more that an earlier document holds; emptied documents go."""
    cut = repeated_spans.cut_repeats(_packed(docs), window=50, keep=("whole",))
    left = cut.filter((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    return _unpacked(docs, left, text=F.col("kept"), n_chars=F.length("kept").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents to the target source weights."""
    return mixing.mix_sources(docs, jobs.SOURCE_WEIGHTS, jobs.OTHER_WEIGHT, temper=jobs.OTHER_TEMPER)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    encoded = bpe.encode_texts(docs, jobs.word_tokenizer(), keep=("doc_id", "lang", "source"))
    return bpe.decode_tokens(encoded, jobs.word_tokenizer(), keep=tuple(encoded.columns))


STAGES = [
    ("language ID", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, with a table in the shared folder after each."""
    docs, root = read_table(spark, folder, "documents"), scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        written = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
