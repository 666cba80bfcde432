"""From raw documents to token ids, in stages that are written and read again.

Each stage takes ``(spark, docs, data_dir)`` with the documents that the stage
before it has kept, and ``data_dir`` with the tables ``labels`` and
``benchmark``.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm.byte_pair import encode
from jobmart.llm.decontaminate import find_benchmark_passages, is_contaminated
from jobmart.llm.line_dedup import remove_repeated_lines
from jobmart.llm.merges import tokenizer_file
from jobmart.llm.ngram_join import similar_texts
from jobmart.llm.queries import read_table
from jobmart.llm.toxicity import score_toxicity
from jobmart.session import scratch_path

#: Score from which a document counts as toxic.
TOXIC = 0.7


def _row_key() -> Column:
    """Identifies a row by id and text, so missing or repeated ids don't mix documents up."""
    return F.xxhash64("doc_id", "text")


def _by_row(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` with the row's key as its id."""
    return docs.select(_row_key().alias("doc_id"), "text")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose row key isn't among the ids of ``rejected``."""
    keys = rejected.select(F.col("doc_id").alias("_row")).distinct()
    return docs.withColumn("_row", _row_key()).join(keys, "_row", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't score as toxic; a label counts for every row with its id."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    labels = docs.select("doc_id", _row_key().alias("_row")).join(labels, "doc_id").select(F.col("_row").alias("doc_id"), "label")
    return _without(docs, score_toxicity(_by_row(docs), labels).where(F.col("score") >= TOXIC))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with each line kept only where it first occurs.

    Documents that lose all their lines go; those without any text before stay.
    """
    has_text = F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    cut = remove_repeated_lines(docs.withColumn("_had_text", has_text)).where(~F.col("_had_text") | has_text)
    return cut.drop("_had_text").withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of similar ones.

    Rows without an id come after all others, and of rows with the same id and
    text one stays.  Texts without words are similar to none.
    """
    groups = similar_texts(_by_row(docs)).select(F.col("doc_id").alias("_row"), "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = (
        docs.select("doc_id", _row_key().alias("_row")).join(groups, "_row")
        .groupBy("component_id").agg(F.min(order).alias("first")).select("first._row")
    )
    return docs.withColumn("_row", _row_key()).join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't consist of benchmark text to a twentieth or more."""
    return _without(docs, find_benchmark_passages(_by_row(docs), read_table(spark, data_dir, "benchmark")).where(is_contaminated()))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return encode(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what each returns is written to the shared checkpoint folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
