"""Corpus jobs over a folder of tables: each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .byte_pair import decode, encode
from .decontaminate import find_benchmark_passages, is_contaminated
from .licences import scan_licences
from .line_dedup import remove_repeated_lines
from .merges import tokenizer_file
from .ngram_join import similar_texts
from .page_layouts import labelled_pages
from .page_text import extract_main_text
from .quality import apply_quality_rules
from .substring_dedup import remove_repeats
from .token_counts import longest_prefix, prefix_token_counts, token_count
from .toxicity import score_toxicity


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the measures behind the verdict."""
    judged = apply_quality_rules(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "failed_rules")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences each document states."""
    return scan_licences(read_table(spark, data_dir, "documents"))


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = decode(encode(read_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 1024) -> DataFrame:
    """Token count of every document, whether it is over the limit, and how much of it fits."""
    counted = prefix_token_counts(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    tokens = token_count(F.col("counts"))
    return counted.select("doc_id", "n_bytes", tokens.alias("n_tokens"), (tokens > limit).alias("over_limit"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scored = score_toxicity(read_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold benchmark passages; contaminated if a twentieth of the words does."""
    found = find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return similar_texts(read_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document an earlier one has, with a digest of what remains."""
    cut = remove_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, each line kept only where it first occurs, near copies included."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page; pages that mark their article teach the model."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, labelled_pages(pages)).withColumn("n_chars", F.length("text").cast("long"))
