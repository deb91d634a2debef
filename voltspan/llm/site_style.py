"""Extract the main text of web pages with a site style tree.

See Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining", 2003. The layouts of
a host's pages are merged node by node. Nodes whose presentation and content vary across pages are
important, while nodes that repeat are part of the template. The merge is a grouped aggregation, so no
task has to hold all of a host's pages, or even its whole tree.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from voltspan.functions.columns import aliased_columns
from voltspan.llm.batches import as_bytes
from voltspan.llm.documents import deduplicate_by_id
from voltspan.llm.expressions import quoted
from voltspan.llm.page_tree import Block, Node, PageTree, short_hash
from voltspan.llm.slabs import Slabs
from voltspan.operators.joins import salted_join
from voltspan.workspace import stage

_HOST = r"^(?:[^/?#]*//)?(?:[^/?#]*@)?(?:www\.)?([^/?#:]*)"

# A subtree's contents contribute to its importance with weight _ATTENUATION ** (the root's number of styles).
_ATTENUATION = 0.9

_OBSERVATION_COLUMNS = ("node", "page", "feature", "chars")


@dataclass(frozen=True)
class ExtractionConfig:
    """Settings for main text extraction.

    Subtrees whose importance (0 to 1) is below ``min_importance`` are pruned. Nodes on fewer than
    ``min_pages`` distinct pages have too few samples to score and are treated as important.

    With ``trust_markup``, nodes marked up as boilerplate are dropped and ``<article>`` bounds the main text,
    because entropy alone cannot distinguish reader comments from an article. Otherwise the main text is the
    smallest subtree with ``main_share`` of the page's important text, or with half of it and the headline.
    """

    min_importance: float = 0.5
    min_pages: int = 3
    main_share: float = 0.8
    trust_markup: bool = True


class _Importance(NamedTuple):
    styles: int
    presentation: float
    content: float
    usual_chars: float


def extract_main_text(
    pages: DataFrame, settings: ExtractionConfig = ExtractionConfig()
) -> DataFrame:
    """Return ``(page_id, url, text)`` for each ``(page_id, url, html)`` page, with one line per text block.

    Null or empty HTML and template-only pages produce empty text. Pages whose URL has no host are scored
    independently, and pages with identical text count once. Ids are handled as in
    ``deduplicate_by_id``, and other columns are ignored.
    """
    host = f"coalesce(nullif(regexp_extract(lower(url), {quoted(_HOST)}), ''), concat('/', page_id))"
    normalized = pages.select(
        "url",
        *aliased_columns(
            page_id="bigint(page_id)", html="coalesce(html, '')", host=host
        ),
    )
    slabs = Slabs.cut(deduplicate_by_id(normalized, "page_id", "html"), "html")
    schema = ", ".join(f"{name} bigint" for name in _OBSERVATION_COLUMNS)
    observations = stage(
        slabs.map(partial(_collect_observations, settings), schema), "page-nodes"
    )
    tree = stage(style_tree(observations, settings.min_pages), "style-tree")
    slab_nodes = stage(observations.select("slab", "node").distinct(), "slab-nodes")
    node_stats = salted_join(slab_nodes, tree, "node", ["slab"])
    return slabs.map_with(
        node_stats,
        partial(_extract_page_texts, settings),
        "page_id bigint, url string, text string",
    ).drop("slab")


def style_tree(observations: DataFrame, min_pages: int) -> DataFrame:
    """Compute each merged node's style count, presentation and content importance, and mean non-link text length.

    For a node on m pages, presentation importance is the base-m entropy of its styles. Content importance
    is one minus the mean entropy of its blocks, where a block on n pages has entropy log_m(n).
    """
    feature_counts = observations.groupBy("node", "feature", "chars").agg(
        *aliased_columns(n="count(DISTINCT page)")
    )
    style_filter = "FILTER (WHERE chars IS NULL)"
    block_filter = "FILTER (WHERE chars IS NOT NULL)"
    aggregations = aliased_columns(
        pages=f"sum(n) {style_filter}",
        styles=f"count(*) {style_filter}",
        style_logs=f"sum(n * ln(n)) {style_filter}",
        block_log=f"coalesce(avg(ln(n)) {block_filter}, 0)",
        chars="coalesce(sum(n * chars), 0)",
    )
    importances = aliased_columns(
        presentation="round(1 - style_logs / (pages * ln(pages)), 9)",
        content="round(1 - block_log / ln(pages), 9)",
        usual_chars="chars / pages",
    )
    nodes = (
        feature_counts.groupBy("node")
        .agg(*aggregations)
        .where(f"pages >= {max(min_pages, 2)}")
    )
    return nodes.select("node", "styles", *importances)


def _parse_page_trees(slab: pa.Table) -> Iterator[PageTree]:
    sources = (source.decode(errors="replace") for source in as_bytes(slab["html"]))
    return map(PageTree, slab["host"].to_pylist(), sources)


def _collect_observations(settings: ExtractionConfig, slab: pa.Table) -> pa.Table:
    """Return one row per node style (its list of children, with null ``chars``) and one row per text block."""
    rows = set()
    for tree in _parse_page_trees(slab):
        nodes, blocks = _get_content_candidates(tree, settings)
        page_hash = short_hash("\n".join(block.text for block in blocks))
        rows.update(
            (node.key, page_hash, short_hash(",".join(node.children)), None)
            for node in nodes
        )
        rows.update(
            (
                block.node.key,
                page_hash,
                short_hash(block.text),
                _count_non_link_chars(block),
            )
            for block in blocks
        )
    sorted_rows = sorted(rows, key=lambda row: row[:3])
    return pa.table(
        {
            name: pa.array([row[i] for row in sorted_rows], pa.int64())
            for i, name in enumerate(_OBSERVATION_COLUMNS)
        }
    )


def _extract_page_texts(
    settings: ExtractionConfig, slab: pa.Table, node_stats: pa.Table
) -> pa.Table:
    columns = (node_stats[name].to_pylist() for name in _Importance._fields)
    site_stats = dict(zip(node_stats["node"].to_pylist(), map(_Importance, *columns)))
    texts = [
        _select_main_text(
            *_get_content_candidates(tree, settings), site_stats, settings
        )
        for tree in _parse_page_trees(slab)
    ]
    return slab.select(["page_id", "url"]).append_column(
        "text", pa.array(texts, pa.string())
    )


def _get_content_candidates(
    tree: PageTree, settings: ExtractionConfig
) -> tuple[list[Node], list[Block]]:
    """Return the page's nodes and blocks, excluding marked-up boilerplate if ``trust_markup`` is set.

    A wrapper that contains the headline and most of the text is not treated as boilerplate.
    """
    if not settings.trust_markup:
        return tree.nodes, tree.blocks
    subtree_chars = _sum_by_subtree(
        tree.nodes, _sum_by_node(tree.blocks, _count_non_link_chars)
    )
    headline_counts = _sum_by_subtree(
        tree.nodes, _sum_by_node(tree.blocks, lambda block: block.is_headline)
    )
    pruned_nodes = set()
    for node in tree.nodes:
        is_wrapper = (
            headline_counts[node]
            and node.children
            and 2 * subtree_chars[node] > subtree_chars[tree.nodes[0]]
        )
        if node.parent in pruned_nodes or (node.is_furniture and not is_wrapper):
            pruned_nodes.add(node)
    nodes = [node for node in tree.nodes if node not in pruned_nodes]
    return nodes, [block for block in tree.blocks if block.node not in pruned_nodes]


def _select_main_text(
    nodes: list[Node],
    blocks: list[Block],
    site_stats: dict[int, _Importance],
    settings: ExtractionConfig,
) -> str:
    if not blocks:
        return ""
    chars = _sum_by_node(blocks, lambda block: len(block.text))
    non_link_chars = _sum_by_node(blocks, _count_non_link_chars)
    node_stats = {
        node: site_stats.get(node.key) or _Importance(1, 1.0, 1.0, non_link_chars[node])
        for node in nodes
    }
    content_scores = {
        node: node_stats[node].content * non_link_chars[node] / chars[node]
        for node in chars
    }
    weights = Counter(
        {node: content_scores[node] * node_stats[node].usual_chars for node in chars}
    )
    headline_nodes = {block.node for block in blocks if block.is_headline}
    article_only = settings.trust_markup and any(
        node.in_article for node in headline_nodes
    )
    main_node = max(
        (node for node in chars if node.in_article or not article_only),
        key=lambda n: (weights[n], chars[n]),
    )
    path_to_root = [main_node]
    while path_to_root[-1].parent:
        path_to_root.append(path_to_root[-1].parent)
    if settings.trust_markup and main_node.in_article:
        content_root = next(node for node in path_to_root if node.tag == "article")
    elif content_scores[main_node] >= settings.min_importance:
        headline_counts = Counter(
            node
            for node in headline_nodes
            if content_scores[node] >= settings.min_importance
        )
        content_root = _find_main_branch(
            path_to_root,
            _sum_by_subtree(nodes, weights),
            _sum_by_subtree(nodes, headline_counts),
            settings,
        )
    else:
        return ""

    composite_scores = _compute_composite_importance(
        nodes, node_stats, content_scores, chars
    )
    retained_nodes = set(path_to_root)
    main_subtree = {content_root}
    for node in nodes:
        if (
            node.parent in retained_nodes
            and composite_scores[node] >= settings.min_importance
        ):
            retained_nodes.add(node)
        if node.parent in main_subtree:
            main_subtree.add(node)
    content_nodes = {
        node
        for node in retained_nodes
        if content_scores.get(node, 0) >= settings.min_importance
    } | {main_node}
    return "\n".join(
        _get_texts_from_headline(
            [block for block in blocks if block.node in content_nodes], main_subtree
        )
    )


def _find_main_branch(
    path_to_root: list[Node],
    weights: Counter[Node],
    headline_counts: Counter[Node],
    settings: ExtractionConfig,
) -> Node:
    """Return the deepest node on the path with ``main_share`` of the important text, or half of it and a headline."""
    total_weight = weights[path_to_root[-1]]
    return next(
        node
        for node in path_to_root
        if weights[node]
        >= total_weight * (0.5 if headline_counts[node] else settings.main_share)
    )


def _compute_composite_importance(
    nodes: list[Node],
    node_stats: dict[Node, _Importance],
    content_scores: dict[Node, float],
    chars: Counter[Node],
) -> dict[Node, float]:
    """Score each subtree by combining its presentation importance with the length-weighted mean of its contents."""
    subtree_chars = _sum_by_subtree(nodes, chars)
    composite_scores = {}
    for node in reversed(nodes):
        weighted_sum = content_scores.get(node, 0) * chars[node]
        weighted_sum += sum(
            composite_scores.get(child, 0) * subtree_chars[child]
            for child in node.children.values()
        )
        content_weight = _ATTENUATION ** node_stats[node].styles if node.children else 1
        composite_scores[node] = (1 - content_weight) * node_stats[
            node
        ].presentation + content_weight * weighted_sum / max(subtree_chars[node], 1)
    return composite_scores


def _get_texts_from_headline(blocks: list[Block], main_subtree: set[Node]) -> list[str]:
    """Return the block texts in the main subtree. If it has no headline, start from the nearest preceding one."""
    body_start = next(i for i, block in enumerate(blocks) if block.node in main_subtree)
    body = [block for block in blocks if block.node in main_subtree]
    if not any(block.is_headline for block in body):
        headline_index = max(
            (i for i in range(body_start) if blocks[i].is_headline), default=body_start
        )
        body = blocks[headline_index:body_start] + body
    return [block.text for block in body]


def _count_non_link_chars(block: Block) -> int:
    return len(block.text) - block.link_chars


def _sum_by_node(
    blocks: list[Block], metric_fn: Callable[[Block], int]
) -> Counter[Node]:
    totals = Counter()
    for block in blocks:
        totals[block.node] += metric_fn(block)
    return totals


def _sum_by_subtree(nodes: list[Node], node_values: Counter[Node]) -> Counter[Node]:
    totals = node_values.copy()
    for node in reversed(nodes[1:]):
        totals[node.parent] += totals[node]
    return totals
