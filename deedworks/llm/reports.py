"""Reports that run each corpus operator with production settings on a directory of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
    when,
)

from deedworks.llm import chat, mixing, quality_rules, sharding
from deedworks.llm.corpus import read_table
from deedworks.llm.decontamination import benchmark_overlap
from deedworks.llm.language import train_language_model
from deedworks.llm.main_text import extract_main_text
from deedworks.llm.page_templates import infer_templates
from deedworks.llm.quality_classifier import QualityModel, train_quality_model
from deedworks.llm.repeated_text import remove_repeated_text
from deedworks.llm.simhash import near_duplicate_groups

MIN_QUALITY = 0.3
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
BASE_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
QUOTE_WORDS, MIN_QUOTED_PERCENT = 13, 5
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MAX_EPOCHS = 2
N_SHARDS = 64


def _assign_fold(n_folds: int) -> Column:
    """Assign a fold by hashing ``doc_id``; null ids get -1 (no fold)."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds, lit(-1))


def train_quality_with_holdout(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a classifier on ``labels.quality``, holding out a fifth of the labels."""
    training = labels.filter(_assign_fold(5) != 0).select(
        "doc_id", col("quality").alias("label")
    )
    return train_quality_model(docs, training)


def plan_production_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix with a word budget of 1.5x the corpus and at most two epochs per source."""
    return mixing.plan_mix(
        docs, mixing.round_robin_weights(*SOURCE_WEIGHTS), [BUDGET], MAX_EPOCHS
    )


def shard_documents(docs: DataFrame) -> DataFrame:
    """Assign documents to shards by id, falling back to the text when the id is null."""
    keys = ["doc_id", when(col("doc_id").isNull(), col("text"))]
    return sharding.assign_shards(docs, sharding.shard_names(N_SHARDS), keys)


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Format conversations as training examples, then parse them back and hash the result."""
    return chat.audit_examples(
        chat.build_prefix_examples(conversations, keep_unanswered=True)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    score = train_quality_with_holdout(
        docs, read_table(spark, data_dir, "labels")
    ).score("text")
    scored = docs.select(
        "doc_id", (_assign_fold(5) == 0).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without duplicate lines and passages, plus the removed spans."""
    return remove_repeated_text(read_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and its near-duplicate group's smallest id."""
    docs = read_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one training example per assistant turn, with the span of the target reply."""
    return chat.build_prefix_examples(read_table(spark, data_dir, "conversations"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics and whether it fails a base rule or passes all rules."""
    docs = read_table(spark, data_dir, "documents")
    steps = quality_rules.plan_cascade(docs, reported=BASE_MEASURES)
    result = quality_rules.apply_cascade(docs, steps, BASE_MEASURES)
    base_failed = quality_rules.TOO_SHORT.rejects(
        result
    ) | quality_rules.REPETITIVE.rejects(result)
    return result.select(
        "doc_id", *BASE_MEASURES, base_failed.alias("base_failed"), "kept"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its lookup table slot and assigned shard."""
    return shard_documents(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing its host's template and boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, infer_templates(pages))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a third of the documents out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    prediction = train_language_model(docs.filter(~held_out)).predict("text")
    predicted = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return predicted.select("doc_id", "held_out", "guess.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, matching spans and matched benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return benchmark_overlap(docs, benchmark, QUOTE_WORDS, MIN_QUOTED_PERCENT).select(
        *("doc_id", "n_words", "n_hit"),
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        *("contaminated", "longest_match", "matches"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the mix, with its source's size and target."""
    return (
        plan_production_mix(read_table(spark, data_dir, "documents"))
        .decisions()
        .drop("budget")
    )
