"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Texts with identical shingle sets are deduplicated to one representative.
2. Each representative is indexed by its coordinate-value pairs (*tokens*), and posting list lengths are computed.
3. Two signatures with enough collisions must share one of their rarest tokens (their *prefix*). Texts with too few
   shared tokens have an empty prefix and are pruned, which covers most of a corpus.
4. Posting lists with the same smallest id (their *leader*) form a neighbourhood, so a text is shuffled once for many
   of its lists. A task merges a neighbourhood's lists, counts collisions and verifies pairs on the full shingle sets.
5. An oversized neighbourhood is split into overlapping blocks that all contain its most typical member (the *hub*).
   This connects a cluster of near duplicates at linear cost. Only members outside the largest component still need
   to be compared with all others.
6. If many remain, e.g. when distinct texts share boilerplate, the neighbourhood is reindexed by the prefixes of its
   full shingle sets. This filter is exact and far more selective. Anything still oversized is compared block by block.

Tasks return only the links that merge components, never all pairs, and no posting list or candidate is dropped for size.
Joins on digest, token, leader, hub and component are salted against skew, as one cluster can hold much of a corpus.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions.scalars import with_sql_columns, to_aliased_columns
from cardsift.llm.batches import sanitize_utf8, with_kernel_columns
from cardsift.llm.components import connected_components, relabel
from cardsift.llm.minhash import SimilarityConfig, find_tile_links
from cardsift.operators.joins import Summary, broadcast_if_small, salted_join
from cardsift.sources.storage import materialize, scratch_scope

# Small blocks are enough to connect duplicates. For all-pairs comparison, larger blocks replicate each member less
# in the shuffle but leave fewer tiles to run in parallel, so block size grows with the square root of the group size.
MIN_BLOCK_ROWS = 64
MAX_BLOCK_ROWS = 1_024
MAX_SHINGLES_PER_BLOCK = 1_000_000

# Indexing a text's individual shingles costs about as much as shuffling its whole set to this many tiles.
MAX_OUTSIDE_BLOCKS = 8

_SKETCH_SCHEMA = "n_shingles bigint, digest binary, signature array<bigint>"
_TILE_KEYS = ("leader", "low", "high")


def _required_block_count(max_rows: int) -> str:
    """Return a SQL aggregate for the number of blocks a group needs to meet the per-block row and shingle limits."""
    block_rows = f"least(greatest(4 * sqrt(count(*)), {MIN_BLOCK_ROWS}), {max_rows})"
    return f"least(ceil(greatest(count(*) / {block_rows}, sum(n_shingles) / {MAX_SHINGLES_PER_BLOCK})), count(*))"


def _join_neighbourhood_stats(
    members: DataFrame, stats: Summary, how: str = "inner"
) -> DataFrame:
    """Join members to their neighbourhood's statistics without sending an oversized neighbourhood to a single task."""
    return stats.join_to(members, ["leader"], spread_by=["doc_id"], how=how)


def _build_neighbourhood_members(doc_tokens: DataFrame) -> DataFrame:
    """Return one row per text and leader of its prefix posting lists, with the tokens of those lists.

    ``doc_tokens`` is a materialized table of texts and their ``tokens``, of which a match must share at least ``needed``.
    """
    postings = doc_tokens.select("doc_id", F.explode("tokens").alias("token"))
    token_stats = postings.groupBy("token").agg(
        *to_aliased_columns({"length": "count(*)", "leader": "min(doc_id)"})
    )
    shared_postings = salted_join(
        postings,
        materialize(token_stats.filter("length > 1")),
        ["token"],
        spread_by=["doc_id"],
    )
    entries = shared_postings.groupBy("doc_id").agg(
        F.expr("sort_array(collect_set(struct(length, token, leader))) AS entries")
    )
    doc_stats = doc_tokens.groupBy("doc_id").agg(
        *to_aliased_columns({"n_shingles": "min(n_shingles)", "needed": "min(needed)"})
    )
    prefixes = with_sql_columns(
        entries.join(doc_stats, "doc_id").filter("size(entries) >= needed"),
        {
            "typicality": "aggregate(entries, 0L, (total, entry) -> total + entry.length)",
            "entries": "slice(entries, 1, size(entries) - int(needed) + 1)",
        },
    )
    prefix_expr = "filter(entries, entry -> entry.leader = leader).token AS prefix"
    members = prefixes.selectExpr(
        "*", "explode(array_distinct(entries.leader)) AS leader"
    )
    return materialize(
        members.selectExpr("doc_id", "n_shingles", "typicality", "leader", prefix_expr)
    )


def _build_connection_tiles(members: DataFrame, oversized: Summary) -> DataFrame:
    """Build one tile per neighbourhood, splitting oversized ones: each member is hashed to two blocks, the hub goes to all."""
    block_exprs = ", ".join(
        f"pmod(xxhash64(doc_id, leader, {salt}), coalesce(blocks, 1))"
        for salt in range(2)
    )
    assignments = _join_neighbourhood_stats(members, oversized, "left")
    assignments = assignments.selectExpr(
        "doc_id",
        "prefix",
        "leader",
        f"explode(array_distinct(array({block_exprs}))) AS block",
    )
    blocks = oversized.join_to(
        assignments.select("leader", "block").distinct(),
        ["leader"],
        spread_by=["block"],
    )
    hubs = blocks.select("hub.*", "leader", "block")
    return with_sql_columns(
        assignments.unionByName(hubs),
        {"component": "doc_id", "low": "block", "high": "block"},
    )


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of neighbourhoods that span multiple components. The largest component is the *core*.

    Each row includes the number of ``blocks`` its neighbourhood needs and how many of them are ``outside`` the core.
    """
    members = materialize(
        relabel(
            with_sql_columns(members, {"component": "doc_id"}), components, "component"
        )
    )
    core_aggs = {"core": "max(struct(count, component)).component", "parts": "count(*)"}
    cores = (
        members.groupBy("leader", "component")
        .count()
        .groupBy("leader")
        .agg(*to_aliased_columns(core_aggs))
    )
    members = _join_neighbourhood_stats(members, Summary.of(cores.filter("parts > 1")))
    members = with_sql_columns(members, {"is_core": "component = core"})
    block_counts = members.groupBy("leader", "is_core").agg(
        *to_aliased_columns({"blocks": _required_block_count(MAX_BLOCK_ROWS)})
    )
    block_totals = block_counts.groupBy("leader").agg(
        *to_aliased_columns(
            {"outside": "sum(if(is_core, 0, blocks))", "blocks": "sum(blocks)"}
        )
    )
    return _join_neighbourhood_stats(members, Summary.of(block_totals))


def _with_shingle_tokens(
    members: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return members with their shingles as tokens and the minimum overlap required to match any neighbour."""
    min_sizes = Summary.of(
        members.groupBy("leader").agg(
            *to_aliased_columns({"smallest": "min(n_shingles)"})
        )
    )
    doc_stats = (
        _join_neighbourhood_stats(members, min_sizes)
        .groupBy("doc_id")
        .agg(*to_aliased_columns({"smallest": "min(smallest)"}))
    )
    min_overlap = f"greatest({threshold_pct} * n_shingles DIV 100, {threshold_pct} * (n_shingles + smallest) DIV {100 + threshold_pct})"
    columns = {
        "n_shingles": "bigint(size(shingles))",
        "tokens": "shingles",
        "needed": f"greatest({min_overlap}, 1)",
    }
    return materialize(
        shingle_sets.join(doc_stats, "doc_id").select(
            "doc_id", *to_aliased_columns(columns)
        )
    )


def _build_comparison_tiles(unresolved: DataFrame) -> DataFrame:
    """Build tiles that pair each non-core member with every other member once. Non-core blocks are numbered first."""
    block_expr = "if(is_core, outside + pmod(xxhash64(doc_id), blocks - outside), pmod(xxhash64(doc_id), outside)) AS block"
    assignments = unresolved.selectExpr(
        "*",
        block_expr,
        "explode(sequence(0L, if(is_core, outside, blocks) - 1)) AS partner",
    )
    tile_key_exprs = "least(block, partner) AS low", "greatest(block, partner) AS high"
    return assignments.selectExpr(
        "doc_id", "prefix", "component", "block", "leader", *tile_key_exprs
    )


def _find_links(
    tiles: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    min_collisions = similarity.min_collisions

    def compare_tile(tile: pa.Table) -> pa.Table:
        return find_tile_links(similarity, min_collisions, tile)

    tiles_with_shingles = salted_join(
        tiles, shingle_sets, ["doc_id"], spread_by=_TILE_KEYS
    )
    return tiles_with_shingles.groupBy(*_TILE_KEYS).applyInArrow(
        compare_tile, "a bigint, b bigint"
    )


def _find_duplicate_components(
    docs: DataFrame, representatives: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    members = _build_neighbourhood_members(
        with_sql_columns(representatives, {"needed": str(similarity.min_collisions)})
    )
    candidates = docs.join(
        broadcast_if_small(members.select("doc_id").distinct()), "doc_id", "left_semi"
    )
    shingle_sets = with_kernel_columns(
        candidates, similarity.pack, "shingles array<bigint>", sanitize_utf8()
    ).drop("text")
    shingle_sets = materialize(shingle_sets.distinct())

    hub_expr = "max_by(struct(doc_id, prefix), struct(typicality, ~doc_id))"
    stats = members.groupBy("leader").agg(
        *to_aliased_columns(
            {"blocks": _required_block_count(MIN_BLOCK_ROWS), "hub": hub_expr}
        )
    )
    oversized = Summary.of(stats.filter("blocks > 1"))
    components = connected_components(
        _find_links(
            _build_connection_tiles(members, oversized), shingle_sets, similarity
        )
    )
    if oversized.table.isEmpty():
        return components

    unresolved = _find_unresolved_members(
        _join_neighbourhood_stats(members, oversized, "left_semi"), components
    )
    if not (
        to_reindex := unresolved.filter(f"outside > {MAX_OUTSIDE_BLOCKS}")
    ).isEmpty():
        reindexed = _find_unresolved_members(
            _build_neighbourhood_members(
                _with_shingle_tokens(to_reindex, shingle_sets, similarity.percent)
            ),
            components,
        )
        unresolved = unresolved.filter(f"outside <= {MAX_OUTSIDE_BLOCKS}").unionByName(
            reindexed
        )
    return connected_components(
        _find_links(_build_comparison_tiles(unresolved), shingle_sets, similarity),
        known=components,
    )


def _merge_components_by_id(components: DataFrame, rows: DataFrame) -> DataFrame:
    """Connect the representatives of all rows that share an id."""
    links = rows.selectExpr("doc_id AS a", "representative AS b").filter(
        "a IS NOT NULL"
    )
    conflicting_ids = materialize(
        links.groupBy("a").agg(F.expr("min(b) < max(b) AS differ")).filter("differ")
    )
    if conflicting_ids.isEmpty():
        return components
    links = links.join(conflicting_ids, "a", "left_semi")
    return connected_components(relabel(links, components, "a", "b"), known=components)


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept`` for each row.

    The full text is split into words on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts
    as one shingle. Null texts and texts without words have no shingles and match nothing.

    Rows that share an id are versions of one document: they share a component, and a link to any of them applies to
    all. Rows with a null id are excluded from matching and kept, with a null component. Empty input gives empty
    output, and extra columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    with scratch_scope(docs.sparkSession):
        sketches = materialize(
            with_kernel_columns(
                docs, similarity.sketch, _SKETCH_SCHEMA, sanitize_utf8()
            ).drop("text")
        )
        digest_groups = sketches.filter(
            "n_shingles > 0 AND doc_id IS NOT NULL"
        ).groupBy("digest", "n_shingles")
        representatives = materialize(
            digest_groups.agg(
                *to_aliased_columns(
                    {"doc_id": "min(doc_id)", "tokens": "first(signature)"}
                )
            )
        )
        representative_ids = representatives.selectExpr(
            "digest", "doc_id AS first_copy"
        )
        rows = salted_join(
            sketches, representative_ids, ["digest"], spread_by=["doc_id"], how="left"
        )
        representative_expr = (
            "if(doc_id IS NULL, NULL, coalesce(first_copy, doc_id)) AS representative"
        )
        rows = materialize(rows.selectExpr("doc_id", "n_shingles", representative_expr))
        components = _merge_components_by_id(
            _find_duplicate_components(docs, representatives, similarity), rows
        )
        report = relabel(rows, components, "representative").withColumnRenamed(
            "representative", "component_id"
        )
        return materialize(
            report.withColumn("kept", F.expr("doc_id <=> component_id")), as_result=True
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each component, with all columns unchanged.

    If several rows share a kept id, the one with the smallest hash is retained. All rows with a null id are retained.
    """
    id_counts = (
        find_near_duplicates(docs, similarity)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = materialize(
        id_counts.filter("NOT kept OR count > 1").select("doc_id", "kept")
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select("doc_id"))
        return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)

    unique_docs = filter_by_ids(duplicate_ids, "left_anti")
    if duplicate_ids.filter("kept").isEmpty():
        return unique_docs
    versions = filter_by_ids(duplicate_ids.filter("kept"), "left_semi").select(
        "doc_id", F.struct("*").alias("row")
    )
    selected_versions = versions.groupBy("doc_id").agg(
        F.expr("min_by(row, xxhash64(string(row))) AS row")
    )
    return unique_docs.union(selected_versions.select("row.*"))
