"""Find and remove long passages that are exact or near duplicates across documents.

Seeds are winnowed word k-mers. Each occurrence of a seed is matched only with its first occurrence, so a passage in a
million documents produces a million matches rather than all pairs. Matches between a document and a source are chained,
each chain is aligned on excerpts of both, and the spans that meet the length and identity thresholds become passages.

This can miss a passage whose seeds are scattered across earlier documents. A second pass therefore seeds every
passage-length window around the matches that produced no passage.

These two passes only handle the bulk of the duplicates, at linear cost. Words they leave uncovered go to the exhaustive
search in ``passage_search``, which depends neither on winnowing nor on which document contains a seed first.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions.scalars import with_sql_columns
from cardsift.llm.batches import flat_map, sanitize_utf8, with_kernel_columns
from cardsift.llm.chaining import Seed, align, chain_seeds, merge_similar_runs
from cardsift.llm.passage_search import PassageBounds, find_remaining_passages
from cardsift.llm.words import (
    NON_SPACE_PATTERN,
    Words,
    flatten_bytes,
    ngram_hashes,
    winnow,
)
from cardsift.operators.joins import broadcast_if_small, salted_join
from cardsift.sources.storage import materialize, scratch_scope

# Every passage-length window contains this many seeds. One may be unique to the document; the rest form a chain.
_SEEDS_PER_WINDOW = 3
_MIN_CHAIN_SEEDS = _SEEDS_PER_WINDOW - 1

_WORD_BYTES = 4
_MATCH_BATCH_SIZE = 200_000

_SEEDS_SCHEMA = "seed bigint, doc_id bigint, x int, is_first boolean"
_CHAINS_SCHEMA = "doc_id bigint, source_id bigint, xs array<int>, ys array<int>"
_ALIGNMENTS_SCHEMA = "stretches array<struct<start: int, end: int, source_start: int, source_end: int, n_equal: int>>"

# A shared seed as (position in the document, source id, position in the source).
SeedMatch = tuple[int, int, int]


@dataclass(frozen=True)
class PassageConfig:
    """Thresholds and seeding parameters for passage deduplication.

    A passage has at least ``min_words`` words, of which a fraction of at least ``min_identity`` match its source.
    It starts and ends with three matching words, because shorter matches occur by chance.

    First-pass seeds have ``seed_words`` words, and chains are penalized by ``gap_cost`` per word skipped between seeds,
    on either side. The exhaustive search derives its seeds from ``min_words`` and ``min_identity``.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 6
    gap_cost: float = 0.03

    def __post_init__(self):
        if not (
            0 < self.seed_words <= self.min_words - _SEEDS_PER_WINDOW + 1
            and self.gap_cost > 0
        ):
            raise ValueError(
                "Seeds must be a few words shorter than passages, and gaps must have a cost."
            )
        if not 0 < self.min_identity <= 1:
            raise ValueError("The identity must be above 0 and at most 1.")

    @property
    def seed_spacing(self) -> int:
        """Winnowing window size: every window of this many consecutive k-mers contains a seed."""
        return (self.min_words - self.seed_words + 1) // _SEEDS_PER_WINDOW

    @property
    def seed_reach(self) -> int:
        """Maximum distance at which two seeds can form a chain on their own."""
        return max(
            self.min_words, math.ceil(self.seed_words * (1 + 1 / (2 * self.gap_cost)))
        )


def _build_seed_rows(
    seeds: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
) -> dict:
    order = np.lexsort((doc_ids, seeds))
    seeds = seeds[order].view(np.int64)
    doc_ids = doc_ids[order]
    is_first = np.ones(len(order), bool)
    is_first[1:] = (seeds[1:] != seeds[:-1]) | (doc_ids[1:] != doc_ids[:-1])
    return {
        "seed": seeds,
        "doc_id": doc_ids,
        "x": positions[order],
        "is_first": is_first,
    }


def _extract_sparse_seeds(
    repeats: PassageConfig, texts: pa.Array, doc_ids: pa.Array
) -> dict:
    words = Words.split(texts, NON_SPACE_PATTERN, lower=True)
    ngrams = ngram_hashes(words.hashes(), repeats.seed_words)
    positions = winnow(ngrams, repeats.seed_spacing)[
        words.window_starts(repeats.seed_words + repeats.seed_spacing - 1)
    ]
    positions = positions[np.diff(positions, prepend=-1) > 0]
    rows = words.text_of(positions)
    return _build_seed_rows(
        ngrams[positions], doc_ids.to_numpy()[rows], positions - words.bounds[rows]
    )


def _extract_full_window_seeds(
    repeats: PassageConfig,
    packed: pa.Array,
    doc_ids: pa.Array,
    matched: pa.Array,
    found: pa.Array,
) -> dict:
    """Seed the passage-length windows that contain enough matched seeds for a chain but overlap no known passage."""
    parts = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
    for words, doc_id, xs, spans in zip(
        packed.to_pylist(), doc_ids.to_pylist(), matched, found.to_pylist()
    ):
        hashes = np.frombuffer(words, np.uint32)
        starts = np.arange(len(hashes) - repeats.min_words + 1)
        xs = np.sort(xs.values.to_numpy())
        seed_counts = np.searchsorted(
            xs, starts + repeats.min_words - repeats.seed_words + 1
        ) - np.searchsorted(xs, starts)
        for span in spans or ():
            seed_counts[max(span["start"] - repeats.min_words + 1, 0) : span["end"]] = 0
        if len(starts := starts[seed_counts >= _MIN_CHAIN_SEEDS]):
            parts.append(
                (
                    ngram_hashes(hashes, repeats.min_words)[starts],
                    np.full(len(starts), doc_id),
                    starts,
                )
            )
    return _build_seed_rows(*map(np.concatenate, zip(*parts)))


def _pack_words(texts: pa.Array) -> dict:
    words = Words.split(texts, NON_SPACE_PATTERN, lower=True)
    return {
        "words": [
            part.tobytes()
            for part in np.split(words.hashes().astype(np.uint32), words.bounds[1:-1])
        ]
    }


def _drop_isolated_matches(df: DataFrame, max_distance: int) -> DataFrame:
    nearest_distance_sql = (
        "least(one.x - get(every, i - 1).x, get(every, i + 1).x - one.x)"
    )
    # Bind the array to a lambda variable so it is evaluated once. A column could be recomputed for each element.
    filter_sql = f"transform(array(matches), every -> filter(every, (one, i) -> {nearest_distance_sql} <= {max_distance}))[0]"
    return with_sql_columns(df, {"matches": filter_sql}).filter("size(matches) > 0")


def _match_seeds(seeds: DataFrame, max_distance: int | None = None) -> DataFrame:
    """Match each seed shared by several documents to its first occurrence, and collect the matches per document.

    If ``max_distance`` is set, drop matches with no other match within that many words, since they cannot be chained.
    """
    with scratch_scope(seeds.sparkSession):
        seeds = materialize(seeds)
        source_aggs = (
            F.expr("min(doc_id) AS source_id"),
            F.expr("min_by(x, doc_id) AS y"),
            F.expr("max(doc_id) AS last_id"),
        )
        sources = (
            seeds.filter("is_first")
            .groupBy("seed")
            .agg(*source_aggs)
            .filter("last_id > source_id")
            .drop("last_id")
        )
        pairs = salted_join(
            seeds, materialize(sources), ["seed"], spread_by=["doc_id", "x"]
        )
        pairs = pairs.filter("doc_id <> source_id OR x <> y")
        matches = pairs.groupBy("doc_id").agg(
            F.expr("sort_array(collect_set(struct(x, source_id, y))) AS matches")
        )
        return materialize(
            (
                matches
                if max_distance is None
                else _drop_isolated_matches(matches, max_distance)
            ),
            as_result=True,
        )


def _iter_sparse_chains(
    repeats: PassageConfig, matches: Iterable[SeedMatch]
) -> Iterator[tuple[int, list[Seed]]]:
    seeds_by_source = defaultdict(list)
    for x, source_id, y in matches:
        seeds = seeds_by_source[source_id]
        # In periodic text a seed overlaps itself at every step. Non-overlapping occurrences cover the same words.
        if not (seeds and seeds[-1][1] == y and x - seeds[-1][0] < repeats.seed_words):
            seeds.append((x, y))
    for source_id, seeds in seeds_by_source.items():
        if len({y for _, y in seeds}) >= _MIN_CHAIN_SEEDS:
            chains = chain_seeds(
                seeds, repeats.seed_words, repeats.min_words, repeats.gap_cost
            )
            yield from (
                (source_id, chain) for chain in chains if len(chain) >= _MIN_CHAIN_SEEDS
            )


def _iter_covering_windows(
    repeats: PassageConfig, matches: Sequence[SeedMatch]
) -> Iterator[tuple[int, list[Seed]]]:
    """Yield the fewest matched windows that cover the same words, since each window is already a full passage."""
    covered_end = 0
    for (x, source_id, y), (next_x, _, _) in pairwise([*matches, (math.inf, 0, 0)]):
        if next_x > covered_end:
            covered_end = x + repeats.min_words
            yield source_id, [(x, y)]


def _chain_batch(choose: Callable, *columns: pa.Array) -> dict:
    chains = {"doc_id": [], "source_id": [], "xs": [], "ys": []}
    for *match_fields, doc_id in zip(*columns):
        matches, doc_id = (
            zip(*(values.values.to_numpy().tolist() for values in match_fields)),
            doc_id.as_py(),
        )
        for source_id, chain in choose(
            [match for match in matches if match[1] != doc_id]
        ):
            for column, value in zip(
                chains.values(), (doc_id, source_id, *zip(*chain))
            ):
                column.append(value)
    return chains


def _align_batch(repeats: PassageConfig, margin: int, *columns: pa.Array) -> dict:
    alignments = []
    for excerpt, source_excerpt, xs, ys in zip(*columns):
        words, source_words = (
            np.frombuffer(packed.as_py(), np.uint32).tolist()
            for packed in (excerpt, source_excerpt)
        )
        xs = xs.values.to_numpy()
        ys = ys.values.to_numpy()
        x, y = max(int(xs[0]) - margin, 0), max(int(ys[0]) - margin, 0)
        runs = align(words, source_words, zip((xs - x).tolist(), (ys - y).tolist()))
        passages = (
            run
            for run in merge_similar_runs(runs, repeats.min_identity)
            if run.x_end - run.x >= repeats.min_words
        )
        alignments.append(
            [
                (x + run.x, x + run.x_end, y + run.y, y + run.y_end, run.equal)
                for run in passages
            ]
        )
    return {"stretches": alignments}


def _build_chains(matches: DataFrame, choose: Callable) -> DataFrame:
    match_fields = matches.select(
        "matches.x", "matches.source_id", "matches.y", "doc_id"
    )
    return materialize(
        flat_map(
            match_fields,
            partial(_chain_batch, choose),
            _CHAINS_SCHEMA,
            _MATCH_BATCH_SIZE,
        )
    )


def _filter_by_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(
        broadcast_if_small(ids.toDF("doc_id").distinct()), "doc_id", "left_semi"
    )


def _align_chains(
    chains: DataFrame, hashed_docs: DataFrame, repeats: PassageConfig, seed_words: int
) -> DataFrame:
    """Align the chains. Each chain is shuffled with only its surrounding excerpts rather than the full texts."""
    margin = 2 * repeats.min_words

    def build_excerpt_sql(positions_col: str) -> str:
        start = f"greatest({positions_col}[0] - {margin}, 0)"
        end = f"array_max({positions_col}) + {seed_words + margin}"
        return f"substring(words, {_WORD_BYTES} * {start} + 1, {_WORD_BYTES} * ({end} - {start}))"

    sources, targets = (
        _filter_by_doc_ids(hashed_docs, chains.select(id_col))
        for id_col in ("source_id", "doc_id")
    )
    sources = sources.selectExpr(
        "doc_id AS source_id", "text_hash AS source_hash", "words"
    )
    chains = salted_join(chains, sources, ["source_id"], spread_by=["doc_id"])
    chains = chains.selectExpr(
        "* EXCEPT (words)", f"{build_excerpt_sql('ys')} AS source_excerpt"
    )
    chains = chains.join(targets, "doc_id").selectExpr(
        "* EXCEPT (words)", f"{build_excerpt_sql('xs')} AS excerpt"
    )
    input_cols = "excerpt", "source_excerpt", "xs", "ys"
    aligned = with_kernel_columns(
        chains, partial(_align_batch, repeats, margin), _ALIGNMENTS_SCHEMA, *input_cols
    )
    return aligned.select(
        "doc_id", "text_hash", "source_id", "source_hash", F.inline("stretches")
    ).distinct()


def _find_second_round_passages(
    matches: DataFrame,
    passages: DataFrame,
    hashed_docs: DataFrame,
    repeats: PassageConfig,
) -> DataFrame:
    """Run the second pass on documents that have seed matches outside their known passages."""
    covered_spans = passages.groupBy("doc_id").agg(
        F.expr("collect_set(struct(start, end)) AS found")
    )
    is_uncovered = (
        "exists(found, span -> one.x >= span.start AND one.x < span.end) IS NOT TRUE"
    )
    uncovered = with_sql_columns(
        matches.join(covered_spans, "doc_id", "left"),
        {"matches": f"filter(matches, one -> {is_uncovered})"},
    )
    uncovered = materialize(
        _drop_isolated_matches(uncovered, repeats.min_words).select(
            "doc_id", "matches.x", "found"
        )
    )
    candidates = (
        _filter_by_doc_ids(hashed_docs, uncovered.select("doc_id"))
        .join(uncovered, "doc_id")
        .select("words", "doc_id", "x", "found")
    )
    seeds = flat_map(
        candidates, partial(_extract_full_window_seeds, repeats), _SEEDS_SCHEMA
    )
    return _align_chains(
        _build_chains(_match_seeds(seeds), partial(_iter_covering_windows, repeats)),
        hashed_docs,
        repeats,
        repeats.min_words,
    )


def _find_seeded_passages(docs: DataFrame, repeats: PassageConfig) -> DataFrame:
    """Find passages by matching winnowed seeds, then full windows, against their first occurrences."""
    with scratch_scope(docs.sparkSession):
        seeds = flat_map(
            docs.select(sanitize_utf8(), "doc_id"),
            partial(_extract_sparse_seeds, repeats),
            _SEEDS_SCHEMA,
        )
        matches = _match_seeds(seeds, repeats.seed_reach)
        chains = _build_chains(matches, partial(_iter_sparse_chains, repeats))
        matched_docs = _filter_by_doc_ids(
            docs, matches.select("doc_id").union(chains.select("source_id"))
        )
        matched_docs = matched_docs.withColumn("text_hash", F.xxhash64("text"))
        hashed_docs = materialize(
            with_kernel_columns(
                matched_docs, _pack_words, "words binary", sanitize_utf8()
            )
            .drop("text")
            .distinct()
        )
        passages = materialize(
            _align_chains(chains, hashed_docs, repeats, repeats.seed_words)
        )
        missed_passages = _find_second_round_passages(
            matches, passages, hashed_docs, repeats
        )
        return materialize(passages.unionByName(missed_passages), as_result=True)


def find_repeated_passages(
    docs: DataFrame, repeats: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return one row per passage that a document shares with a source, which is a document with a smaller id.

    The columns are ``doc_id``, ``text_hash``, ``source_id``, ``source_hash``, the word ranges ``start`` to ``end`` and
    ``source_start`` to ``source_end``, and ``n_equal``, the number of matching words. Passages in a document can
    overlap. The full text is tokenized on ASCII whitespace, with A-Z lowercased.

    Null texts, short texts and rows with a null id produce no passages. Rows that share an id count as one document and
    are never each other's source; the hashes (``xxhash64`` of the text) distinguish their texts. Empty input returns no
    rows, and extra columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text").filter(
        "doc_id IS NOT NULL"
    )
    with scratch_scope(docs.sparkSession):
        seeded = _find_seeded_passages(docs, repeats)
        remaining = find_remaining_passages(
            docs, seeded, PassageBounds(repeats.min_words, repeats.min_identity)
        )
        return materialize(seeded.unionByName(remaining).distinct(), as_result=True)


def _remove_passages(texts: pa.Array, passages: pa.Array) -> dict:
    words, (_, offsets) = Words.split(texts, NON_SPACE_PATTERN), flatten_bytes(texts)
    cleaned_texts = texts.cast(pa.binary()).to_pylist()
    removed_spans = [[] for _ in range(len(texts))]
    for row, (spans, merged) in enumerate(zip(passages.to_pylist(), removed_spans)):
        for span in spans or ():
            if merged and span["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], span["end"])
            else:
                merged.append(span)
        if merged:
            starts = np.append(
                words.starts[words.bounds[row] : words.bounds[row + 1]],
                offsets[row + 1],
            )
            boundaries = [
                offsets[row],
                *(starts[edge] for span in merged for edge in span.values()),
                offsets[row + 1],
            ]
            cleaned_texts[row] = b"".join(
                words.data[start:end]
                for start, end in zip(boundaries[::2], boundaries[1::2])
            )
    return {"text": cleaned_texts, "n_words": words.counts, "removed": removed_spans}


def remove_repeated_passages(
    docs: DataFrame, repeats: PassageConfig = PassageConfig()
) -> DataFrame:
    """Deduplicate the passages found by ``find_repeated_passages``, keeping each only in its first document.

    Each input row yields ``doc_id``, the remaining ``text``, ``n_words`` before removal, the ``removed`` word ranges,
    their ``source_ids``, and ``n_copies``, the number of passages elsewhere that have this row as their source.
    Whitespace after a passage is removed with it. Null texts stay null, and a row is kept even if all its words are
    removed.
    """
    passages = find_repeated_passages(docs, repeats)
    # A passage can be found as overlapping or adjacent spans, which count as one copy.
    window_spec = (
        "PARTITION BY doc_id, text_hash, source_id, source_hash ORDER BY start, end"
    )
    prev_max_end = F.expr(
        f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    copies = passages.withColumn("reached", prev_max_end).filter(
        "start > nvl(reached, -1)"
    )
    targets_and_sources = passages.selectExpr(
        "doc_id", "text_hash", "struct(start, end) AS span", "source_id"
    ).unionByName(
        copies.selectExpr("source_id AS doc_id", "source_hash AS text_hash"),
        allowMissingColumns=True,
    )
    summary = targets_and_sources.groupBy("doc_id", "text_hash").agg(
        F.expr("sort_array(collect_set(span)) AS spans"),
        F.expr("sort_array(collect_set(source_id)) AS source_ids"),
        F.expr("count_if(span IS NULL) AS n_copies"),
    )
    keyed_docs = docs.select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"), "text"
    )
    keyed_docs = keyed_docs.join(
        broadcast_if_small(summary), ["doc_id", "text_hash"], "left"
    )
    schema = "text string, n_words bigint, removed array<struct<start: int, end: int>>"
    return with_kernel_columns(
        keyed_docs, _remove_passages, schema, sanitize_utf8(), "spans"
    ).selectExpr(
        "doc_id",
        "text",
        "n_words",
        "removed",
        "nvl(source_ids, array()) AS source_ids",
        "nvl(n_copies, 0) AS n_copies",
    )
