"""Jobs for the text operators. Each reads full tables from an input directory and returns one row per document or page.

Depending on the job, the directory must contain ``documents.parquet`` (doc_id, text, lang), ``pages.parquet``
(page_id, url, html) and/or ``benchmark.parquet`` (item_id, text).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.llm.contamination import find_contamination
from cardsift.llm.language import TrainingConfig, fit_language_model, with_language
from cardsift.llm.near_duplicates import find_near_duplicates
from cardsift.llm.passages import remove_repeated_passages
from cardsift.llm.personal_data import DETECTORS, with_personal_data
from cardsift.llm.pieces import PieceModel, with_piece_ids
from cardsift.llm.quality import BASE_RULES, with_quality
from cardsift.llm.sharding import HashRing, with_shards
from cardsift.llm.site_style import extract_main_text
from cardsift.llm.token_counts import WordPieceAutomaton, with_token_counts
from cardsift.sources.storage import materialize

IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"
RECORD_HEADER_BYTES = 8


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/benchmark.parquet")


def _read_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_documents(spark, input_dir).select("doc_id", "text")


def identify_languages(
    spark: SparkSession,
    input_dir: str,
    max_training_rows: int = TrainingConfig.max_rows,
) -> DataFrame:
    """Predict the language of each document. A quarter of the documents are held out of training for evaluation."""
    docs_df = read_documents(spark, input_dir)
    model = fit_language_model(
        docs_df.filter(f"NOT {IS_HELD_OUT}"), TrainingConfig(max_rows=max_training_rows)
    )
    return with_language(
        docs_df.selectExpr("doc_id", f"{IS_HELD_OUT} AS held_out", "text"), model
    ).drop("text")


def encode_pieces(
    spark: SparkSession, input_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece IDs and verify that they decode to the original text."""
    encoded_df = with_piece_ids(
        _read_texts(spark, input_dir), PieceModel.load(model_path), verify=True
    )
    return encoded_df.selectExpr(
        "doc_id",
        "bigint(nvl(array_size(token_ids), 0)) AS n_tokens",
        "token_ids",
        "round_trips",
    )


def group_near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group documents with a five-word shingle similarity of at least 0.75, and flag the first in each group."""
    return find_near_duplicates(_read_texts(spark, input_dir))


def count_tokens(
    spark: SparkSession, input_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Count the words and greedy WordPiece tokens in each document."""
    return with_token_counts(
        _read_texts(spark, input_dir), WordPieceAutomaton.load(vocabulary_path)
    ).drop("text")


def cut_repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that are exact or near duplicates of text in an earlier document."""
    return remove_repeated_passages(_read_texts(spark, input_dir)).selectExpr(
        "doc_id",
        "n_words",
        "aggregate(removed, 0L, (words, span) -> words + span.end - span.start) AS n_removed_words",
        "size(removed) > 0 OR n_copies > 0 AS has_repeat",
        "n_copies",
        "removed",
        "source_ids",
        "text",
    )


def _format_spans(spans: str) -> str:
    return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"


def report_personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count unobfuscated PII in each document by type, and list all PII spans, including obfuscated ones."""
    pii_df = with_personal_data(_read_texts(spark, input_dir))
    return pii_df.withColumn(
        "open", F.expr("filter(spans, span -> NOT span.disguised)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(open, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in DETECTORS
        ),
        f"sha2({_format_spans('open')}, 256) AS base_sha256",
        f"{_format_spans('spans')} AS spans",
        "bigint(size(spans) - size(open)) AS n_disguised",
    )


def assign_shards(spark: SparkSession, input_dir: str, shards: int = 24) -> DataFrame:
    """Assign each document a shard and a slot within it. Shard row counts differ by at most one."""
    manifest_df = _read_texts(spark, input_dir).selectExpr(
        "doc_id",
        f"bigint(nvl(octet_length(text), 0)) + {RECORD_HEADER_BYTES} AS size",
        "crc32(nvl(text, '')) AS text_crc32",
    )
    return with_shards(materialize(manifest_df), HashRing(shards)).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def judge_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute quality metrics for each document and list the rules it fails."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.name for rule in BASE_RULES])
    ).alias("base_failed")
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return with_quality(_read_texts(spark, input_dir)).select(
        "doc_id", *metric_cols, base_failed, "kept", "failed_rules"
    )


def extract_articles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    articles_df = extract_main_text(spark.read.parquet(f"{input_dir}/pages.parquet"))
    return articles_df.withColumn("n_chars", F.length("text").cast("bigint"))


def report_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each document, count the words covered by ten-word benchmark windows and the benchmark items matched."""
    return find_contamination(
        _read_texts(spark, input_dir), read_benchmark(spark, input_dir)
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )
