"""Corpus jobs over the tables of a folder: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import bpe, chat, language, leaks, manifest, mixing, nearest, near_copies, quality, ranked, repeated_spans, toxicity, url_rules
from rivulet.sources.tables import read_table

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
#: Share of the mixed corpus that a named source takes. The other sources divide the rest by the
#: square roots of their sizes, so that a large one does not crowd out the small ones.
SOURCE_WEIGHTS = {"src0": 0.1}
OTHER_WEIGHT = 0.9
OTHER_TEMPER = 0.5
SEARCH_EVERY = 50


def word_tokenizer() -> str:
    """Path of the word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, by a checksum of their id; those without an id belong to it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5, F.lit(0)) == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    return quality.judge_quality(read_table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Documents repeated to the target source weights, in a new random order."""
    return mixing.mix_sources(read_table(spark, folder, "documents"), SOURCE_WEIGHTS, OTHER_WEIGHT, temper=OTHER_TEMPER)


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule that decides on every page's address."""
    return url_rules.judge_urls(read_table(spark, folder, "pages"), url_rules.rules_table(spark, URL_RULES))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned without the held-out fifth."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out())
    labels = (read_table(spark, folder, "labels").filter(F.col("toxic").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    by_hash = (F.xxhash64("doc_id"), "doc_id")
    others = docs.filter(~F.col("held_out")).select("doc_id").distinct().join(labels, "doc_id", "left_anti").withColumn("toxic", F.lit(None).cast("int"))
    picked = labels.orderBy(*by_hash).limit(toxicity.TRAINING_DOCUMENTS).union(others.orderBy(*by_hash).limit(toxicity.OTHER_DOCUMENTS))
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))  # as many ids as picked
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(texts), keep=("doc_id", "held_out"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def uncut_word_digests(cut: DataFrame) -> DataFrame:
    """Counts and a digest of the words that remain in each document."""
    words = F.regexp_replace(F.btrim(F.coalesce("kept", F.lit("")), F.lit(quality.SPACE)), r"[ \t-\r]+", " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages of 13 words and more that an earlier one holds."""
    return uncut_word_digests(repeated_spans.cut_repeats(read_table(spark, folder, "documents"), window=13))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded, as counts and digests."""
    return token_digests(bpe.encode_texts(read_table(spark, folder, "documents"), word_tokenizer()), word_tokenizer())


def token_digests(encoded: DataFrame, tokenizer: str) -> DataFrame:
    decoded = bpe.decode_tokens(encoded, tokenizer, keep=("doc_id", "token_ids"))
    return decoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word shingles agree to 85 percent, directly or in steps."""
    return near_copies.near_copies(read_table(spark, folder, "documents"), shingle=4, percent=85)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read turns and learned texts back from the output."""
    schema = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string"
    read_back = F.udf(chat.describe_formatted, schema)
    return (chat.format_conversations(turns).withColumn("read", read_back("formatted", "loss_spans"))
            .select("conv_id", "read.*", F.length("formatted").cast("long").alias("formatted_chars")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest sign codes of every fiftieth embedding among all embeddings."""
    codes = nearest.sign_codes(read_table(spark, folder, "embeddings"))
    return nearest.nearest_codes(codes.filter(F.col("id") % SEARCH_EVERY == 0), codes, k=10)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, learned without the held-out fifth."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out())
    model = language.learn_languages(docs.filter(~F.col("held_out")))
    return language.identify_languages(docs, model, keep=("doc_id", "held_out"))


#: Columns that a document's digest covers, in this order.
SEALED_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proofs of all documents, checked against a copy in which every fifth text lost its capitals."""
    docs = read_table(spark, folder, "documents")
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    text = F.when(tampered, F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).otherwise(F.col("text"))
    rows = docs.select("doc_id", "source", manifest.row_digest(*SEALED_COLUMNS).alias("leaf"), manifest.row_digest(*SEALED_COLUMNS[:-1], text).alias("found"))
    return manifest.seal(rows).select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items every document repeats, and how many of its words that concerns."""
    found = leaks.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    names = F.array_join(F.sort_array(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names.cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def best_benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked.best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), k=20)
