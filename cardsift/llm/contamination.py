"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window's fingerprint is the minimum hash of its k-grams. Identical windows have identical fingerprints, so there are
no false negatives, and adjacent windows usually share a fingerprint. Each fingerprint is expanded to the windows that
selected it. These are joined to the benchmark windows on both fingerprint and words, so hash collisions cannot cause
false positives.

A size-capped Bloom filter discards nearly all fingerprints that are not in the benchmark. The corpus is therefore
scanned once and its text is not shuffled.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.llm.batches import sanitize_utf8, with_kernel_columns
from cardsift.llm.words import ALPHANUMERIC_PATTERN, Words, ngram_hashes, winnow
from cardsift.operators.joins import Summary, broadcast_if_small
from cardsift.sources.storage import materialize, scratch_scope

WINDOW_WORDS = 10
GRAM_WORDS = 6

_FILTER_BITS_PER_FINGERPRINT = 256
_MAX_FILTER_BITS = 1 << 28
_FILTER_SHIFTS = (0, 28)

_SCAN_SCHEMA = "n_words bigint, stretches array<struct<fingerprint: bigint, length: int, start: bigint, context: string>>"

# Counts the words covered by the union of the spans, which must be sorted by start.
_COVERED_WORDS_SQL = """aggregate(
    spans,
    named_struct('words', 0L, 'reach', 0L),
    (so_far, span) -> named_struct(
        'words', so_far.words + greatest(span.end - greatest(span.start, so_far.reach), 0),
        'reach', greatest(span.end, so_far.reach))
).words"""


def _bloom_might_contain(bits: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    positions = [fingerprints >> shift & 64 * len(bits) - 1 for shift in _FILTER_SHIFTS]
    return np.logical_and.reduce(
        [bits[position >> 6] >> (position & 63) & 1 for position in positions]
    )


def _build_bloom_filter(windows_df: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the benchmark fingerprints. Reaching the size cap only raises the false positive rate."""
    num_bits = min(
        1 << (_FILTER_BITS_PER_FINGERPRINT * (windows_df.count() + 1)).bit_length(),
        _MAX_FILTER_BITS,
    )
    positions = ", ".join(
        f"shiftrightunsigned(fingerprint, {shift}) & {num_bits - 1}"
        for shift in _FILTER_SHIFTS
    )
    by_cell = windows_df.selectExpr(f"explode(array({positions})) AS place").groupBy(
        F.expr("place DIV 64").alias("cell")
    )
    nonzero_cells = by_cell.agg(
        F.expr("bit_or(shiftleft(1L, int(place % 64))) AS bits")
    ).toArrow()
    bits = np.zeros(num_bits // 64, np.int64)
    bits[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bits.view(np.uint64)


def _group_windows_by_fingerprint(
    words: Words,
    hashes: np.ndarray,
    starts: np.ndarray,
    length: int,
    gram: int,
    bits: np.ndarray | None,
):
    """Group consecutive windows at ``starts`` that select the same k-gram, yielding ``(text index, group)`` pairs."""
    gram = min(gram, length)
    gram_hashes = ngram_hashes(hashes, gram)
    min_indices = winnow(gram_hashes, length - gram + 1)[starts]
    offsets = np.flatnonzero(np.diff(min_indices, prepend=-1, append=-1))
    first_words = starts[offsets[:-1]]
    last_words = starts[offsets[1:] - 1] + length - 1
    fingerprints = gram_hashes[min_indices[offsets[:-1]]]
    mask = slice(None) if bits is None else _bloom_might_contain(bits, fingerprints)
    first_words = first_words[mask]
    last_words = last_words[mask]
    fingerprints = fingerprints[mask].view(np.int64)
    for text_index, first, last, fingerprint in zip(
        words.text_of(first_words), first_words, last_words, fingerprints
    ):
        context = words.data[words.starts[first] : words.ends[last]]
        yield text_index, (
            fingerprint,
            length,
            first - words.bounds[text_index],
            context,
        )


def _scan_documents(
    lengths: Sequence[int], gram: int, bits: np.ndarray, texts: pa.Array
) -> dict:
    words = Words.split(texts, ALPHANUMERIC_PATTERN, lower=True)
    hashes = words.hashes()
    window_groups = [[] for _ in range(len(texts))]
    for length in lengths:
        for text_index, group in _group_windows_by_fingerprint(
            words, hashes, words.window_starts(length), length, gram, bits
        ):
            window_groups[text_index].append(group)
    return {"n_words": words.counts, "stretches": window_groups}


def _scan_benchmark_items(window: int, gram: int, texts: pa.Array) -> dict:
    words = Words.split(texts, ALPHANUMERIC_PATTERN, lower=True)
    hashes = words.hashes()
    window_groups = [[] for _ in range(len(texts))]
    for length in set(np.minimum(words.counts, window).tolist()) - {0}:
        starts = (
            words.window_starts(window)
            if length == window
            else words.bounds[:-1][words.counts == length]
        )
        for text_index, group in _group_windows_by_fingerprint(
            words, hashes, starts, length, gram, None
        ):
            window_groups[text_index].append(group)
    return {"n_words": words.counts, "stretches": window_groups}


def _explode_windows(scanned_df: DataFrame, *keys: str) -> DataFrame:
    """Explode each fingerprint's window group into one row per window, including the window's text."""
    words_col = F.regexp_extract_all("context", F.lit(ALPHANUMERIC_PATTERN), 0).alias(
        "words"
    )
    groups_df = scanned_df.select(*keys, F.inline("stretches")).select("*", words_col)
    return groups_df.selectExpr(
        "*", "explode(sequence(0, size(words) - length)) AS step"
    ).selectExpr(
        *keys,
        "fingerprint",
        "array_join(slice(words, step + 1, length), ' ') AS window",
        "named_struct('start', start + step, 'end', start + step + length) AS span",
    )


def _row_hash() -> Column:
    """Hash the ID and text to distinguish rows with a null or duplicate ID."""
    return F.xxhash64("doc_id", "text")


def _find_overlaps(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """Return word counts for all rows, and the matched spans and item IDs for rows that overlap the benchmark."""
    scan_items = partial(_scan_benchmark_items, window, gram)
    items_df = with_kernel_columns(
        benchmark_df.select("item_id", "text"),
        scan_items,
        _SCAN_SCHEMA,
        sanitize_utf8(),
    )
    windows = _explode_windows(items_df, "item_id").groupBy("fingerprint", "window")
    windows = Summary.of(
        windows.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    lengths = [
        row[0]
        for row in windows.table.select(F.size(F.split("window", " ")))
        .distinct()
        .collect()
    ]

    scan_docs = partial(
        _scan_documents, lengths, gram, _build_bloom_filter(windows.table)
    )
    hashed_df = docs_df.select("doc_id", _row_hash().alias("row_hash"), "text")
    scanned_df = materialize(
        with_kernel_columns(hashed_df, scan_docs, _SCAN_SCHEMA, sanitize_utf8()).drop(
            "text"
        )
    )
    matches_df = windows.join_to(
        _explode_windows(scanned_df, "doc_id", "row_hash"),
        ["fingerprint", "window"],
        spread_by=["row_hash"],
    )
    overlaps_df = matches_df.groupBy(
        F.col("doc_id").alias("hit_id"), F.col("row_hash").alias("hit_hash")
    ).agg(
        F.sort_array(F.collect_set("span")).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )
    return scanned_df.drop("stretches"), overlaps_df


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = GRAM_WORDS,
) -> DataFrame:
    """Report benchmark overlap for each row: ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``item_ids``.

    Words are runs of ASCII alphanumerics and non-ASCII characters, with A-Z lowercased. A window is ``window``
    consecutive words of a benchmark item (``item_id``, ``text``), or the whole item if it is shorter. ``spans`` holds
    the word ranges that match a window, ``n_hit`` counts the words they cover, and ``item_ids`` lists the distinct
    matching items. ``gram`` affects performance but not the result.

    Null and empty texts have no words in either input. Items with a null ID still match but are not listed. Each row
    is evaluated on its own full text, even if its ID is null or duplicated. An empty benchmark matches nothing, an
    empty corpus returns no rows, and extra columns are ignored.
    """
    with scratch_scope(docs_df.sparkSession):
        word_counts_df, overlaps_df = _find_overlaps(
            docs_df, benchmark_df, window, gram
        )
        overlaps_df = materialize(overlaps_df)
        report_df = word_counts_df.join(
            overlaps_df, F.expr("doc_id <=> hit_id AND row_hash = hit_hash"), "left"
        ).selectExpr(
            "doc_id",
            "n_words",
            f"coalesce({_COVERED_WORDS_SQL}, 0) AS n_hit",
            "coalesce(spans, array()) AS spans",
            "coalesce(item_ids, array()) AS item_ids",
        )
        return materialize(report_df, as_result=True)


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = GRAM_WORDS,
) -> DataFrame:
    """Drop rows that overlap the benchmark, as defined by ``find_contamination``. All columns are preserved."""
    with scratch_scope(docs_df.sparkSession):
        _, overlaps_df = _find_overlaps(docs_df, benchmark_df, window, gram)
        overlaps_df = materialize(
            overlaps_df.select("hit_id", "hit_hash"), as_result=True
        )
    overlaps_df = broadcast_if_small(overlaps_df)
    join_condition = docs_df["doc_id"].eqNullSafe(overlaps_df["hit_id"]) & (
        _row_hash() == overlaps_df["hit_hash"]
    )
    return docs_df.join(overlaps_df, join_condition, "left_anti")
