"""Ready-to-run jobs over the tables of a folder: each takes a session and the folder's path."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwash.llm.contamination import find_leaks
from orderwash.llm.grades import grade_documents
from orderwash.llm.language import identify_language
from orderwash.llm.line_dedup import drop_repeated_lines
from orderwash.llm.mixture import count_words, mix_sources
from orderwash.llm.near_duplicates import near_duplicates
from orderwash.llm.packing import pack
from orderwash.llm.personal_data import KINDS, find_personal_data
from orderwash.llm.repetition import repetition_rules
from orderwash.llm.resampling import resample
from orderwash.llm.search import search
from orderwash.llm.toxicity import score_toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(parts: int, part: int) -> Column:
    """Documents that models don't learn from, so that their quality can be measured on them."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic. A fifth of the labels is held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, _table(spark, folder, "labels").where(~_held_out(5, 0)))
    predicted = (F.col("toxicity") >= 0.5).cast("int")
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), F.col("toxicity").alias("score"), predicted.alias("predicted"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The likeliest language of each document. A quarter of the documents is held out."""
    docs = _table(spark, folder, "documents")
    found = identify_language(docs.select("doc_id", "text"), docs.where(~_held_out(4, 2)).select("text", "lang"))
    language = F.coalesce("language.best", F.lit("und")).alias("lang_pred")
    return found.select("doc_id", _held_out(4, 2).alias("held_out"), language, "language.score", "language.accepted")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles or more."""
    return near_duplicates(_table(spark, folder, "documents"), threshold=85, width=3)


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document occur in test items, and a digest of which items."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = find_leaks(docs, _table(spark, folder, "benchmark"))
    n_hit = F.aggregate("leak.spans", F.lit(0).cast("long"), lambda total, x: total + x[1] - x[0])
    return found.select(
        "doc_id",
        "leak.n_words",
        n_hit.alias("n_hit"),
        F.size("leak.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "leak.items"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers."""
    found = find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    place = lambda span: F.array_position(F.array(*map(F.lit, KINDS)), span["kind"])
    ordered = lambda spans: F.array_sort(F.transform(spans, lambda x: F.struct(x["begin"], place(x), x["kind"], x["end"])))
    listed = lambda spans: F.array_join(F.transform(ordered(spans), lambda x: F.concat_ws(":", x["kind"], x["begin"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("personal.base", lambda x: x["kind"] == kind)).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in KINDS]
    both = F.concat("personal.base", "personal.added")
    return found.select("doc_id", *counts, F.sha2(listed(F.col("personal.base")), 256).alias("base_sha256"), listed(both).alias("spans"))


def expected_grades(spark: SparkSession, folder: str) -> DataFrame:
    """The grade that each document can expect: 0 poor, 1 well written but toxic, 2 good."""
    marks = _table(spark, folder, "labels")
    grade = F.when(F.col("quality") == 0, 0).otherwise(2 - F.col("toxic"))
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return grade_documents(docs, marks.select("doc_id", grade.alias("grade")), good=2).drop("text")


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document's symbols, repeated lines and repeated passages, and whether to keep it."""
    return repetition_rules(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "quality.*")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence of 2,048 words that each piece of each document goes to."""
    return pack(_table(spark, folder, "documents"))


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses to other documents, and a digest of what stays."""
    docs = drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of one and a half times all words takes, with sources weighing 3, 1, 2 in turn."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", count_words("text").alias("n_words"))
    mixed = mix_sources(docs, weights=(3, 1, 2), share=1.5, most=2)
    taken = (F.col("mix.n_words") * F.col("mix.copies")).alias("taken")
    return mixed.select("doc_id", F.col("mix.n_words").alias("size"), F.col("mix.source_words").alias("source_size"), "mix.target", taken)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each test item best."""
    return search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=50)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn so that they resemble the test items, with the weight of all others."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    drawn = resample(docs, _table(spark, folder, "benchmark"), percent=10, min_words=20)
    return drawn.select("doc_id", "draw.n_features", "draw.weight", "draw.score", "draw.rank")
