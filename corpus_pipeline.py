"""Corpus preprocessing: quality filtering, near-duplicate removal, decontamination, PII masking and tokenization.

Each stage takes the session, the previous stage's output and the input directory. All stages except the last preserve
their input columns. See the operators in ``cardsift.llm`` for how nulls and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.llm.batches import limit_arrow_batch_size
from cardsift.llm.contamination import drop_contaminated
from cardsift.llm.jobs import read_benchmark, read_documents
from cardsift.llm.near_duplicates import drop_near_duplicates
from cardsift.llm.personal_data import mask_personal_data
from cardsift.llm.pieces import PieceModel, with_piece_ids
from cardsift.llm.quality import drop_low_quality
from cardsift.sources.storage import materialize, scratch_scope


def _materialize_docs(docs: DataFrame) -> DataFrame:
    """Materialize Python UDF output in small Arrow batches. Lazy evaluation would use the consumer's batch size."""
    with limit_arrow_batch_size(docs.sparkSession):
        return materialize(docs, as_result=True)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each cluster."""
    with limit_arrow_batch_size(spark):
        return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with any benchmark item in ``sf_dir``."""
    with limit_arrow_batch_size(spark):
        return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``, if present, for texts that changed."""
    if "n_chars" not in docs.columns:
        return _materialize_docs(mask_personal_data(docs))
    length_and_hash = F.expr("struct(n_chars AS stated, xxhash64(text) AS text_hash)")
    updated_length = F.expr(
        "if(xxhash64(text) = n_chars.text_hash, n_chars.stated, length(text))"
    )
    return _materialize_docs(
        mask_personal_data(docs.withColumn("n_chars", length_and_hash)).withColumn(
            "n_chars", updated_length
        )
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` using the SentencePiece model in ``TOKENIZER_DIR``.

    The ``round_trips`` column indicates whether decoding the token IDs reproduces the original text.
    """
    encoded_df = with_piece_ids(docs, PieceModel.load(), verify=True)
    return _materialize_docs(
        encoded_df.withColumn(
            "n_tokens", F.expr("bigint(nvl(array_size(token_ids), 0))")
        )
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask_identifiers),
    ("sentencepiece", tokenize),
]
_MATERIALIZING_STAGES = (mask_identifiers, tokenize)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        with scratch_scope(spark):
            docs = stage(spark, docs, sf_dir)
            if stage not in _MATERIALIZING_STAGES:
                docs = materialize(docs, as_result=True)
    return docs
