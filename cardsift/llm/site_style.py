"""Main-text extraction with site style trees (Yi, Liu and Li, 2003).

The DOM trees of a host's pages are merged by grouping on a hash of each element's path. Template content has low
entropy in the merged tree: the same children (presentation) and the same text (content) repeat across pages. Each page
is then pruned of subtrees whose composite importance is low relative to their ancestors.

Entropy alone is not enough: reader comments vary as much as articles do, and a site may have only one page. Importance
is therefore weighted by semantic markup (zero for menus, ads, comments and anything outside the article) and by the
fraction of non-link text.

A host's pages are never collected into a single partition. Its tree is built from partial aggregates and joined back on
page layout, with skewed node and layout keys salted.
"""

import math
from collections import Counter
from dataclasses import dataclass, fields
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.llm.batches import sanitize_utf8, with_kernel_columns
from cardsift.llm.markup import (
    ARTICLE,
    FURNITURE,
    HEADER,
    MAIN,
    PROSE_TAGS,
    UNREAD,
    Outline,
    parse_outline,
)
from cardsift.operators.joins import Summary, salted_join
from cardsift.sources.storage import materialize

_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
)
_NON_TABLE_PROSE_TAGS = PROSE_TAGS - {"table", "tr", "td"}
_PAGE_FRAGMENT_BATCH_SIZE = 20_000

_OUTLINE_COLUMNS = [column.name for column in fields(Outline)]
_PARSED_SCHEMA = """parents array<int>, labels array<string>, roles array<int>, linked array<int>, owners array<int>,
    texts array<string>, nodes array<bigint>,
    seen array<struct<node: bigint, style: bigint, content: bigint, chars: bigint>>"""


@dataclass(frozen=True)
class PruningConfig:
    """A subtree is pruned if its weighted importance is below ``threshold`` times that of its best ancestor.

    An element with ``n`` styles takes a fraction ``attenuation ** n`` of its importance from its content, and the rest
    from its style entropy. If the markup declares no article, the fallback is the smallest subtree that contains the
    headline and ``article_share`` of the informative text expected for pages with this layout.
    """

    threshold: float = 0.4
    attenuation: float = 0.9
    article_share: float = 0.5


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def _extract_style_nodes(
    outline: Outline, site_hash: int
) -> tuple[list[int], list[tuple]]:
    """Return each element's style-tree node, and each node's style hash, content hash and text length on this page.

    Layout elements are identified by their position among siblings with the same label. Prose elements vary in number,
    so they share a node, except for the first and last child, where templates tend to insert boilerplate.
    """
    nodes = [site_hash]
    sibling_counts = Counter()
    styles = {site_hash: {}}
    contents = {site_hash: []}
    last_child = {parent: element for element, parent in enumerate(outline.parents)}
    for element, (parent, label) in enumerate(
        zip(outline.parents[1:], outline.labels[1:]), start=1
    ):
        sibling_counts[parent, label] += 1
        position = (
            (element == parent + 1, element == last_child[parent])
            if label in _NON_TABLE_PROSE_TAGS
            else sibling_counts[parent, label]
        )
        nodes.append(_hash(path_segment := f"{label} {position}", nodes[parent]))
        styles[nodes[parent]][path_segment] = None
        styles.setdefault(nodes[-1], {})
        contents.setdefault(nodes[-1], [])
    for owner, text in zip(outline.owners, outline.texts):
        contents[nodes[owner]].append(text)
    texts = {node: "".join(fragments) for node, fragments in contents.items()}
    return nodes, [
        (node, _hash(" ".join(styles[node])), _hash(text), len(text))
        for node, text in texts.items()
    ]


def _parse_pages(pages: pa.Array, sites: pa.Array) -> dict:
    parse_cache = {}
    columns = {name: [] for name in (*_OUTLINE_COLUMNS, "nodes", "seen")}
    for html, site in zip(pages.to_pylist(), sites.to_pylist()):
        outline = parse_outline((html or "").removeprefix("\ufeff"), parse_cache)
        for column, value in zip(
            columns.values(),
            (*vars(outline).values(), *_extract_style_nodes(outline, _hash(site))),
        ):
            column.append(value)
    return columns


def build_style_tree(parsed_df: DataFrame) -> DataFrame:
    """Return the nodes shared by multiple pages, with their ``pages`` and ``styles`` counts and mean ``chars``.

    ``same_style`` and ``same_content`` sum ``n ln n`` over groups of ``n`` pages with identical style or content.
    """
    occurrences_df = parsed_df.select(F.inline("seen"))
    unpivoted_df = occurrences_df.selectExpr(
        "node", "chars", "stack(2, true, style, false, content) AS (is_style, value)"
    )
    counts_df = unpivoted_df.groupBy("node", "is_style", "value").agg(
        F.expr("count(*) AS n"), F.expr("sum(chars) AS chars")
    )
    # Use decimals so the sums do not depend on aggregation order.
    n_log_n = "CAST(n * ln(n) AS DECIMAL(28, 9))"
    return (
        counts_df.groupBy("node")
        .agg(
            F.expr("sum(n) FILTER (WHERE is_style) AS pages"),
            F.expr("count_if(is_style) AS styles"),
            F.expr("sum(chars) / sum(n) AS chars"),
            F.expr(f"double(sum({n_log_n}) FILTER (WHERE is_style)) AS same_style"),
            F.expr(
                f"double(sum({n_log_n}) FILTER (WHERE NOT is_style)) AS same_content"
            ),
        )
        .filter("pages > 1")
    )


def _entropy(sum_n_log_n: float, pages: int) -> float:
    """Return the base-``pages`` entropy of a grouping of pages. Ungrouped pages count as singleton groups."""
    return (
        max(round(1 - sum_n_log_n / (pages * math.log(pages)), 6), 0.0)
        if pages > 1
        else 1.0
    )


class _Page:
    """A parsed page with the statistics of its style-tree nodes."""

    def __init__(self, outline: Outline, nodes: list[int], tree: dict[int, dict]):
        self.outline = outline
        self.nodes = nodes
        self.elements = range(len(nodes))
        self.chars = [0] * len(nodes)
        for owner, text in zip(outline.owners, outline.texts):
            self.chars[owner] += len(text.strip())
        default_stats = {
            "pages": 1,
            "styles": 1,
            "chars": None,
            "same_style": 0.0,
            "same_content": 0.0,
        }
        self.facts = [tree.get(node, default_stats) for node in nodes]
        self.is_headline = [label.partition(".")[0] == "h1" for label in outline.labels]
        self.counts = self._counted()
        self.chars = [
            chars * is_content for chars, is_content in zip(self.chars, self.counts)
        ]

    def _branch_totals(self, values) -> list:
        totals = list(values)
        for element in reversed(self.elements[1:]):
            totals[self.outline.parents[element]] += totals[element]
        return totals

    def _counted(self) -> list[bool]:
        """Return a mask that excludes subtrees marked up as boilerplate, unless they clearly contain the article."""
        roles = self.outline.roles
        chars = self._branch_totals(self.chars)
        headline_counts = self._branch_totals(self.is_headline)
        main_counts = self._branch_totals(role == MAIN for role in roles)
        is_content, in_article = [True], [False]
        for element, parent, role in zip(
            self.elements[1:], self.outline.parents[1:], roles[1:]
        ):
            wraps_page = (
                main_counts[element]
                or headline_counts[element]
                and 2 * chars[element] > chars[0]
            )
            is_article_header = role == HEADER and in_article[parent]
            is_boilerplate = (
                role == UNREAD
                or role in (HEADER, FURNITURE)
                and not (wraps_page or is_article_header)
            )
            is_content.append(is_content[parent] and not is_boilerplate)
            in_article.append(in_article[parent] or role in (ARTICLE, MAIN))
        return is_content

    def _article(self, min_share: float) -> list[int]:
        """Return the article's root elements, falling back to the whole page."""
        elements_per_node, expected_chars = Counter(self.nodes), []
        for node, stats, chars, link_chars in zip(
            self.nodes, self.facts, self.chars, self.outline.linked
        ):
            length = (
                chars
                if stats["chars"] is None
                else stats["chars"] / elements_per_node[node]
            )
            expected_chars.append(
                chars
                and length
                * (1 - link_chars / chars)
                * _entropy(stats["same_content"], stats["pages"])
            )
        expected_chars, chars = self._branch_totals(
            expected_chars
        ), self._branch_totals(self.chars)
        headline_counts = self._branch_totals(
            is_h1 and is_content
            for is_h1, is_content in zip(self.is_headline, self.counts)
        )
        for role in (ARTICLE, MAIN):
            candidates = [
                element
                for element in self.elements
                if self.outline.roles[element] == role and chars[element]
            ]
            if with_headline := [
                element for element in candidates if headline_counts[element]
            ]:
                return with_headline
            if (
                candidates
                and sum(chars[element] for element in candidates)
                >= min_share * chars[0]
            ):
                return candidates
            if (
                candidates
                and sum(expected_chars[element] for element in candidates)
                >= min_share * expected_chars[0]
                > 0
            ):
                return candidates
        return [self._around_headline(expected_chars, min_share)]

    def _around_headline(self, expected_chars: list[float], min_share: float) -> int:
        """Find the smallest subtree with enough of the expected text and a top heading that varies across pages."""
        content_varies = [
            _entropy(stats["same_content"], stats["pages"]) > 0 for stats in self.facts
        ]
        tags = [label.partition(".")[0] for label in self.outline.labels]
        for heading_tag in ("h1", "h2"):
            is_heading = [
                tag == heading_tag and varies and is_content
                for tag, varies, is_content in zip(tags, content_varies, self.counts)
            ]
            heading_counts = self._branch_totals(is_heading)
            for element in reversed(self.elements):
                if (
                    heading_counts[element] > is_heading[element]
                    and expected_chars[element] > min_share * expected_chars[0]
                ):
                    # An h2 may also start an article section, in which case the sections are same-label siblings.
                    parent, label = (
                        self.outline.parents[element],
                        self.outline.labels[element],
                    )
                    sibling_count = sum(
                        key == (parent, label)
                        for key in zip(self.outline.parents, self.outline.labels)
                    )
                    return (
                        parent if heading_tag == "h2" and sibling_count > 1 else element
                    )
        return 0

    def _importance(self, pages: int, attenuation: float) -> list[float]:
        """Compute each element's composite importance bottom-up, weighting content by text length."""
        chars = self._branch_totals(self.chars)
        importance = [0.0] * len(self.nodes)
        child_totals = [0.0] * len(self.nodes)
        has_children = set(self.outline.parents)
        for element in reversed(self.elements):
            stats = self.facts[element]
            page_count = max(pages, stats["pages"])
            content_score = child_totals[element] + self.chars[element] * _entropy(
                stats["same_content"], page_count
            )
            content_score /= max(chars[element], 1)
            weight = attenuation ** stats["styles"] if element in has_children else 1.0
            importance[element] = weight * content_score + (1 - weight) * max(
                _entropy(stats["same_style"], page_count), content_score
            )
            child_totals[self.outline.parents[element]] += (
                chars[element] * importance[element]
            )
        return importance

    def main_text(self, pruning: PruningConfig) -> str:
        outline = self.outline
        article_roots = set(self._article(pruning.article_share))
        importance = self._importance(
            self.facts[min(article_roots)]["pages"], pruning.attenuation
        )
        chars = self._branch_totals(self.chars)
        link_chars = self._branch_totals(
            length * is_content
            for length, is_content in zip(outline.linked, self.counts)
        )
        # Track the maximum importance on the path to each retained element, and which elements are prose.
        path_max, prose_elements = {}, set()
        for element, parent in enumerate(outline.parents):
            score = importance[element] * (
                1 - link_chars[element] / max(chars[element], 1)
            )
            if (
                outline.labels[element] in PROSE_TAGS
                and 0 not in article_roots
                or self.is_headline[element]
            ):
                prose_elements.add(element)
            if element in article_roots:
                path_max[element] = score
            elif parent in path_max and self.counts[element]:
                if (
                    element in prose_elements
                    or score >= pruning.threshold * path_max[parent]
                ):
                    path_max[element] = max(
                        path_max[parent], 0.0 if element in prose_elements else score
                    )
        fragments = (
            text if owner in path_max else " "
            for owner, text in zip(outline.owners, outline.texts)
        )
        return " ".join("".join(fragments).split())


def _prune_pages(
    pruning: PruningConfig,
    nodes: pa.Array,
    trees: pa.Array,
    layouts: pa.Array,
    *outlines: pa.Array,
) -> dict:
    texts, trees_by_layout = [], {}
    for tree, layout, page_nodes, *outline in zip(
        trees, *(column.to_pylist() for column in (layouts, nodes, *outlines))
    ):
        if layout not in trees_by_layout:
            trees_by_layout[layout] = {
                stats["node"]: stats for stats in tree.as_py() or ()
            }
        texts.append(
            _Page(Outline(*outline), page_nodes, trees_by_layout[layout]).main_text(
                pruning
            )
        )
    return {"text": texts}


def extract_main_text(
    pages: DataFrame, pruning: PruningConfig = PruningConfig()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's full ``html``.

    Character references are decoded, whitespace is collapsed, and blocks are joined by a space in document order.
    Null or empty HTML yields empty text. A page without a host is treated as its own site and scored on markup alone,
    as is a site whose pages are all identical. IDs are passed through, so null and duplicate IDs are safe, and
    duplicate rows get identical text. Empty input yields no rows, and extra columns are ignored.
    """
    host = F.nullif(
        F.regexp_extract(F.lower(sanitize_utf8("url")), _HOST_PATTERN, 1), F.lit("")
    )
    site = F.coalesce(host, F.xxhash64("html").cast("string"))
    parsed_df = with_kernel_columns(
        pages.select("page_id", "url", "html"),
        _parse_pages,
        _PARSED_SCHEMA,
        sanitize_utf8("html"),
        site,
    )
    parsed_df = materialize(
        parsed_df.drop("html").withColumn(
            "layout", F.xxhash64(F.sort_array("seen.node"))
        )
    )

    layouts_df = (
        parsed_df.select("layout", "seen.node")
        .distinct()
        .select("layout", F.explode("node").alias("node"))
    )
    tree_df = materialize(build_style_tree(parsed_df))
    nodes_df = salted_join(layouts_df, tree_df, ["node"], spread_by=["layout"])
    layout_trees = Summary.of(
        nodes_df.groupBy("layout").agg(
            F.collect_list(F.struct(*tree_df.columns)).alias("tree")
        )
    )
    pruned_df = with_kernel_columns(
        layout_trees.join_to(
            parsed_df, ["layout"], spread_by=["page_id", "url"], how="left"
        ),
        partial(_prune_pages, pruning),
        "text string",
        *("nodes", "tree", "layout", *_OUTLINE_COLUMNS),
        chunk_bytes=_PAGE_FRAGMENT_BATCH_SIZE,
    )
    return pruned_df.select("page_id", "url", "text")
