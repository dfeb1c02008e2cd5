"""Language identification with a linear softmax over averaged hashed subword embeddings (Joulin et al., 2017).

The model is trained with stochastic gradient descent on a bounded sample, then applied to each full text in Spark.
Part of the sample is held out for confidence calibration, and a prediction is rejected if its calibrated probability
is too low (Chow, 1970).
"""

from dataclasses import dataclass, replace
from itertools import product, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.llm.batches import segment_sums, sanitize_utf8, with_kernel_columns
from cardsift.llm.words import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    Words,
    flatten_bytes,
    sliding_uint64,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

_LETTER_PATTERN = r"\p{L}"
_WORD_PATTERN = r"[a-z\x80-\xFF]+"
_SUBWORD_BYTES = np.array([1, 2, 3, 4])
_CALIBRATION_FOLDS = 5
_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters. The sample has at most ``max_rows`` rows, roughly balanced across languages.

    Each row contributes ``passages`` passages of 8 to ``passage_chars`` characters, taken at random offsets. This
    bounds the sample size regardless of text length and keeps short inputs well represented. A prediction is accepted
    if its calibrated probability is at least ``min_confidence``.
    """

    max_rows: int = 4_000
    passages: int = 6
    passage_chars: int = 512
    bucket_bits: int = 17
    dimensions: int = 16
    epochs: int = 3
    batch_size: int = 32
    learning_rate: float = 4.0
    min_confidence: float = 0.8
    seed: int = 42


def _hash_subwords(words: pa.Array, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each space-padded word's byte n-grams, and the per-word offsets into them."""
    space, separator = (pa.scalar(value, pa.large_binary()) for value in (b" ", b""))
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(
            space, words.cast(pa.large_binary()), space, separator
        )
    )
    in_bounds = (np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data)))[
        :, None
    ] >= _SUBWORD_BYTES
    ngrams = (sliding_uint64(data)[:, None] & LOW_BYTE_MASKS[_SUBWORD_BYTES])[in_bounds]
    ngram_counts = np.maximum(np.diff(offsets)[:, None] - _SUBWORD_BYTES + 1, 0).sum(
        axis=1
    )
    return (ngrams * GOLDEN_RATIO_64 >> 64 - bucket_bits).astype(np.intp), np.append(
        0, np.cumsum(ngram_counts)
    )


def _tokenize(texts: pa.Array) -> Words:
    return Words.split(pc.utf8_lower(texts), _WORD_PATTERN)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``embeddings`` has one column per hash bucket and ``weights`` one per language.

    Averaging discards text length, so calibration scales the logits by ``sharpness * subwords ** growth``, with the
    subword count capped at that of the longest calibration passage. It also mixes in a uniform distribution with
    weight ``doubt``, to allow for texts that look unambiguous but are multilingual or mislabelled.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    max_subwords: int = 1
    doubt: float = 0.0
    threshold: float = TrainingConfig.min_confidence

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the raw logits and subword count of each text. Each distinct word is embedded only once."""
        words = _tokenize(texts)
        vocabulary, word_ids = words.distinct()
        buckets, bounds = _hash_subwords(
            vocabulary, self.embeddings.shape[1].bit_length() - 1
        )
        subword_counts = segment_sums(np.diff(bounds)[word_ids], words.bounds)
        word_sums = (
            segment_sums(row[buckets], bounds).astype(np.float64)
            for row in self.embeddings
        )
        text_sums = np.column_stack(
            [segment_sums(sums[word_ids], words.bounds) for sums in word_sums]
        )
        return (
            text_sums / np.maximum(subword_counts, 1)[:, None] @ self.weights,
            subword_counts,
        )

    def probabilities(
        self, logits: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        scale = (
            self.sharpness
            * np.clip(subword_counts, 1, self.max_subwords) ** self.growth
        )
        return (1 - self.doubt) * _softmax(logits * scale[:, None]) + self.doubt / len(
            self.languages
        )

    def predict(self, texts: pa.Array) -> dict:
        probs = self.probabilities(*self.logits(texts))
        has_letter = (
            pc.match_substring_regex(texts, _LETTER_PATTERN)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        predictions = np.where(
            has_letter,
            np.array(self.languages, object)[probs.argmax(axis=1)],
            UNDETERMINED,
        )
        score = np.where(predictions != UNDETERMINED, probs.max(axis=1), 0.0)
        return {
            "lang_pred": predictions,
            "score": score,
            "accepted": score >= self.threshold,
        }


def _sample_passages(labelled_docs: DataFrame, config: TrainingConfig) -> pa.Table:
    """Return shuffled passages with their language and source text hash. Duplicate texts count once."""
    labelled_docs = labelled_docs.filter(F.col("lang").isNotNull())
    lang_counts = (
        labelled_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    count_by_lang = F.create_map(
        *(F.lit(value) for row in lang_counts for value in row)
    ).cast("map<string, bigint>")
    # Approximate each row's random rank within its language without partitioning by language.
    rank = (
        F.xxhash64("doc_id", "text", F.lit(config.seed)) / 2.0**64 + 0.5
    ) * count_by_lang[F.col("lang")]
    ranked = labelled_docs.select(
        "lang",
        sanitize_utf8(),
        F.xxhash64("text").alias("text_hash"),
        rank.alias("rank"),
    )
    ranked = ranked.filter(
        (F.col("rank") <= config.max_rows) & F.col("text").rlike(_LETTER_PATTERN)
    )

    def extract_passage(index):
        length_draw, offset_draw = (
            F.xxhash64("text_hash", index, F.lit(salt)) / 2.0**64 + 0.5
            for salt in range(2)
        )
        length = (8 * F.pow(config.passage_chars / 8, length_draw)).cast("int")
        return F.substr(
            "text",
            (offset_draw * F.greatest(F.length("text") - length, F.lit(0))).cast("int")
            + 1,
            length,
        )

    passages = F.transform(
        F.sequence(F.lit(1), F.lit(config.passages)), extract_passage
    ).alias("passages")
    selected = (
        ranked.select("lang", "text_hash", "rank", passages)
        .orderBy("rank", "text_hash")
        .limit(config.max_rows)
    )
    sample = selected.select(
        "lang", "text_hash", F.explode("passages").alias("text")
    ).distinct()
    return sample.orderBy(F.xxhash64("lang", "text_hash", "text")).toArrow()


def _run_gradient_descent(
    languages: tuple[str, ...],
    texts: pa.Array,
    labels: np.ndarray,
    config: TrainingConfig,
) -> LanguageModel:
    """Minimize cross-entropy. Embeddings are zero-initialized so that unseen subwords favour no language."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((config.dimensions, 1 << config.bucket_bits), np.float32)
    weights = rng.normal(size=(config.dimensions, len(languages)))
    batches = []
    for start in range(0, len(texts), config.batch_size):
        words = _tokenize(texts[start : start + config.batch_size])
        buckets, bounds = _hash_subwords(words.as_arrow(), config.bucket_bits)
        batches.append(
            (
                buckets.astype(np.int32),
                bounds[words.bounds],
                labels[start : start + config.batch_size],
            )
        )

    batch_order = np.concatenate(
        [rng.permutation(len(batches)) for _ in range(config.epochs)]
    )
    for step, batch_index in enumerate(batch_order):
        buckets, bounds, targets = batches[batch_index]
        buckets, subword_counts = buckets.astype(np.intp), np.diff(bounds)
        learning_rate = config.learning_rate * (1 - step / len(batch_order))
        inverse_counts = 1 / np.maximum(subword_counts, 1)[:, None]
        hidden = (
            np.column_stack([segment_sums(row[buckets], bounds) for row in embeddings])
            * inverse_counts
        )
        errors = _softmax(hidden @ weights)
        errors[np.arange(len(targets)), targets] -= 1
        for row, update in zip(
            embeddings,
            (-learning_rate * inverse_counts * errors @ weights.T).T.astype(np.float32),
        ):
            np.add.at(row, buckets, np.repeat(update, subword_counts))
        # Each embedding receives a fraction of the error while the weights receive all of it, so scale their step to match.
        weights -= (
            learning_rate * inverse_counts.mean() / len(targets) * hidden.T @ errors
        )
    return LanguageModel(
        languages, embeddings, weights, threshold=config.min_confidence
    )


def _calibrate(
    model: LanguageModel, texts: pa.Array, labels: np.ndarray
) -> LanguageModel:
    """Grid-search logit scaling and smoothing by likelihood. Smoothing stays positive even on an error-free sample."""
    logits, subword_counts = model.logits(texts)
    smoothing_grid, model = np.geomspace(1 / (len(labels) + 2), 0.3, 16), replace(
        model, max_subwords=max(int(subword_counts.max()), 1)
    )

    def evaluate_scaling(
        sharpness: float, growth: float
    ) -> tuple[float, LanguageModel]:
        scaled_model = replace(model, sharpness=sharpness, growth=growth)
        label_probs = scaled_model.probabilities(logits, subword_counts)[
            np.arange(len(labels)), labels
        ]
        log_likelihoods = np.log(
            np.outer(label_probs, 1 - smoothing_grid)
            + smoothing_grid / len(model.languages)
        ).sum(axis=0)
        return log_likelihoods.max(), replace(
            scaled_model, doubt=smoothing_grid[log_likelihoods.argmax()]
        )

    scaling_grid = product(np.geomspace(0.01, 10, 31), np.linspace(0, 1, 5))
    return max(starmap(evaluate_scaling, scaling_grid), key=lambda trial: trial[0])[1]


def fit_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``. ``doc_id`` is used only to sample independently of partitioning.

    Rows with no label or no letters are ignored. If no rows remain, the model always predicts ``und``.
    """
    sample = _sample_passages(labelled_docs, config)
    if not sample.num_rows:
        return LanguageModel(
            (UNDETERMINED,), np.zeros((1, 2), np.float32), np.zeros((1, 1))
        )
    texts = sample["text"].combine_chunks()
    text_hashes = sample["text_hash"].to_numpy()
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    is_holdout = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        lang_hashes = np.unique(text_hashes[labels == label])
        is_holdout |= np.isin(
            text_hashes, lang_hashes[_CALIBRATION_FOLDS - 1 :: _CALIBRATION_FOLDS]
        )
    model = _run_gradient_descent(
        tuple(languages), texts.filter(~is_holdout), labels[~is_holdout], config
    )
    if not is_holdout.any():
        return model
    return _calibrate(model, texts.filter(is_holdout), labels[is_holdout])


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``accepted`` (the score meets the threshold).

    Predictions use only ``text``, in full. Null texts and texts without letters get ``und`` with score 0. Ties go to
    the language that sorts first. Rows are scored independently with no shuffle, so duplicate rows get identical
    results and empty input gives empty output. Other columns pass through unless an output column overwrites them.
    """
    schema = "lang_pred string, score double, accepted boolean"
    return with_kernel_columns(
        docs, model.predict, schema, sanitize_utf8(), chunk_bytes=_CHUNK_BYTES
    )
