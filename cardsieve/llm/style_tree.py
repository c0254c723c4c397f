"""Main-text extraction from web pages with site style trees (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree, where each node represents the elements at the same
path. Parts that repeat across a site are treated as template, and parts that vary as content:

- a content node is important if its sentences occur on few of its pages (low entropy);
- a presentation node is important if its children have many arrangements (high entropy);
- a subtree's importance combines that of its root and its descendants, attenuated at each level.

Unimportant subtrees are then pruned from each page. Entropy provides no signal for a single-page
site or an advert that never repeats, so a node's importance is also ignored when the markup
identifies it as boilerplate, such as navigation, adverts or comments.

A site's tree is never held in memory in full. Nodes are keyed by a hash of host and path, and
merged by aggregation.
"""

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    get,
    inline,
    lit,
    log,
    posexplode,
    product,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)
from xxhash import xxh32_intdigest, xxh64_intdigest

from cardsieve.llm.html_blocks import Element, Role, extract_blocks
from cardsieve.llm.text import sanitise_text
from cardsieve.llm.urls import url_host
from cardsieve.llm.workers import arrow_column
from cardsieve.operators.keyed import lookup_join, broadcast_or_shuffle_join
from cardsieve.operators.shaping import alias_columns
from cardsieve.sources.workspace import Workspace

_SENTENCE_END = re.compile(r"[.!?|·•] ")
_DIGITS = b"0123456789"
_NODE_TYPE = pa.struct(
    {
        "node": pa.int64(),
        "parent": pa.int32(),
        "style": pa.int64(),
        "children": pa.int32(),
        "role": pa.int32(),
        "title": pa.bool_(),
    }
)
_CONTENT_TYPE = pa.struct(
    {
        "node": pa.int64(),
        "chars": pa.int64(),
        "link_chars": pa.int64(),
        "sentences": pa.list_(pa.int32()),
    }
)
_PAGE_TYPE = pa.struct(
    {
        "layout": pa.int64(),
        "nodes": pa.list_(_NODE_TYPE),
        "contents": pa.list_(_CONTENT_TYPE),
        "blocks": pa.list_(pa.struct({"place": pa.int32(), "text": pa.string()})),
    }
)
_LINEAGES_TYPE = pa.list_(pa.list_(pa.int64()))
_FLAGS_TYPE = pa.list_(pa.bool_())


def _hash_parts(*parts: object) -> int:
    return xxh64_intdigest(repr(parts)) - 2**63


def _sentence_hashes(text: str) -> set[int]:
    """Hash a block's sentences, ignoring digits so that dates and counters add no variation."""
    sentences = _SENTENCE_END.split(text + " ")
    return {
        xxh32_intdigest(sentence.encode().translate(None, _DIGITS)) >> 1
        for sentence in sentences
        if sentence
    }


def _build_page_tree(site: str, html: str) -> dict:
    """Build a page's part of the site tree, with parents first and text stored in content nodes."""
    nodes = []
    node_indices = {}
    children = {}
    contents = {}
    blocks = []

    def get_or_add_child(parent: int, label: str, element: Element) -> int:
        if (parent, label) not in node_indices:
            node_indices[parent, label] = len(nodes)
            children.setdefault(parent, []).append(label)
            node_id = _hash_parts(nodes[parent]["node"] if nodes else site, label)
            role = int(element.role)
            is_title = element.tag == "h1"
            nodes.append(
                {"node": node_id, "parent": parent, "role": role, "title": is_title}
            )
        return node_indices[parent, label]

    def get_or_add_path(element: Element | None) -> int:
        return (
            get_or_add_child(get_or_add_path(element.parent), element.label, element)
            if element
            else -1
        )

    for element, text, link_chars in extract_blocks(html):
        index = get_or_add_child(get_or_add_path(element), "text", element)
        empty_content = {
            "node": nodes[index]["node"],
            "chars": 0,
            "link_chars": 0,
            "sentences": set(),
        }
        content = contents.setdefault(index, empty_content)
        content["chars"] += len(text)
        content["link_chars"] += link_chars
        content["sentences"] |= _sentence_hashes(text)
        blocks.append({"place": index, "text": text})
    for index, node in enumerate(nodes):
        labels = children.get(index, [])
        node.update(style=_hash_parts(labels), children=len(labels))
    layout = _hash_parts([node["node"] for node in nodes])
    return {
        "layout": layout,
        "nodes": nodes,
        "contents": [*contents.values()],
        "blocks": blocks,
    }


def _build_page_trees(hosts: pa.Array, pages: pa.Array) -> pa.Array:
    htmls = (page.as_py() for page in pages)
    trees = (
        _build_page_tree(host or html, html)
        for host, html in zip(hosts.to_pylist(), htmls)
    )
    return pa.array(trees, _PAGE_TYPE, size=len(pages))


def _lineages(layouts: pa.Array) -> pa.Array:
    """Return the path from each node up to the root, for every layout."""

    def build_lineages(nodes: list[dict]) -> list[list[int]]:
        lineages = []
        for node in nodes:
            lineages.append(
                [node["node"], *(lineages[node["parent"]] if lineages else [])]
            )
        return lineages

    return pa.array(
        [build_lineages(nodes.as_py()) for nodes in layouts], _LINEAGES_TYPE
    )


def _content_statistics(trees: DataFrame) -> DataFrame:
    """Compute each content node's mean length, link density and mean log page count per sentence."""
    contents = trees.select(inline("contents"))
    sentence_frequencies = (
        contents.select("node", explode("sentences").alias("sentence"))
        .groupBy("node", "sentence")
        .count()
        .select("node", log("count").alias("log_sharing"))
    )
    return (
        sentence_frequencies.unionByName(
            contents.drop("sentences"), allowMissingColumns=True
        )
        .groupBy("node")
        .agg(
            avg("log_sharing").alias("sentence_entropy"),
            avg("chars").alias("chars"),
            (F.sum("link_chars") / F.sum("chars")).alias("link_share"),
        )
    )


def _style_statistics(layouts: DataFrame) -> DataFrame:
    """Compute each node's `lineage`, page count (`pages`) and child arrangement statistics."""
    pages = col("pages")
    total_pages = F.sum("pages")
    return (
        layouts.withColumn("lineage", arrow_column(_lineages, _LINEAGES_TYPE, "nodes"))
        .select("pages", inline(arrays_zip("nodes", "lineage")))
        .groupBy("nodes.node", "nodes.role", "nodes.style", "nodes.children", "lineage")
        .agg(total_pages.alias("pages"))
        .groupBy("node", "role", "lineage")
        .agg(
            count("*").alias("styles"),
            (log(total_pages) - F.sum(pages * log(pages)) / total_pages).alias(
                "style_entropy"
            ),
            (F.sum(pages * col("children")) / total_pages).alias("children"),
            total_pages.alias("pages"),
        )
    )


@dataclass(frozen=True)
class StyleTreeExtractor:
    """Removes content below `min_content` importance, and whole subtrees below `min_branch`.

    `attenuation` controls how much of a subtree's importance propagates to its parent. If
    `trust_markup` is false, pruning relies only on entropy and link density.
    """

    min_content: float = 0.4
    min_branch: float = 0.15
    attenuation: float = 0.9
    trust_markup: bool = True

    def extract(self, pages: DataFrame) -> DataFrame:
        """Replace each page's `html` with its main `text`, separating blocks with a blank line.

        Null HTML or a page with no main text yields an empty string. A page whose `url` has no host
        is treated as its own site. Duplicate rows each get their text, and if all of a site's pages
        are duplicates of one article, nothing is removed for being repeated.
        """
        workspace = Workspace(pages.sparkSession, "style-trees")
        tree = arrow_column(
            _build_page_trees, _PAGE_TYPE, url_host(), sanitise_text("html")
        ).alias("tree")
        page = struct("*").alias("page")
        trees = workspace.materialize(
            pages.select(page, tree).select(
                col("page").dropFields("html", "text").alias("page"), "tree.*"
            ),
            compression="zstd",
        )
        layout_aggs = alias_columns(nodes=first("nodes"), pages=count("*"))
        layouts = workspace.materialize(trees.groupBy("layout").agg(*layout_aggs))
        nodes = workspace.materialize(self._node_importance(trees, layouts))
        keep_masks = workspace.materialize(
            self._verdicts(layouts, self._with_branches(nodes))
        )

        total_mask_size = keep_masks.agg(F.sum(size("kept") + 1)).first()[0] or 0
        trees_with_masks = broadcast_or_shuffle_join(
            trees, keep_masks, ["layout"], "left", total_mask_size
        )
        main_blocks = F.filter("blocks", lambda block: get("kept", block["place"]))
        texts = trees_with_masks.withColumn(
            "text", array_join(main_blocks["text"], "\n\n")
        )
        return texts.select("page.*", "text")

    def _node_importance(self, trees: DataFrame, layouts: DataFrame) -> DataFrame:
        """Compute each node's `own` importance and its propagation weight per child (`passes_on`).

        Entropies are normalised so that a uniform distribution over a node's pages scores 1.
        """
        # Two pages sharing a headline do not imply a template, so articles need more evidence.
        smoothing = when(col("role") == Role.ARTICLE.value, 2).otherwise(0)
        content_score = 1 - try_divide(
            "sentence_entropy", log(col("pages") + smoothing)
        )
        presentation_score = try_divide("style_entropy", log("pages"))
        # A single-child wrapper neither adds nor attenuates importance.
        is_wrapper = (col("styles") == 1) & (col("children") == 1)
        descendant_weight = when(is_wrapper, 1.0).otherwise(
            F.pow(self.attenuation, "styles")
        )
        own_importance = when(
            col("chars").isNotNull(), coalesce(content_score, lit(1.0))
        ).otherwise((1 - descendant_weight) * coalesce(presentation_score, lit(1.0)))
        node_stats = _style_statistics(layouts).join(
            _content_statistics(trees), "node", "left"
        )
        child_weight = try_divide(descendant_weight, "children").alias("passes_on")
        return node_stats.select(
            "node",
            "lineage",
            "pages",
            "chars",
            "link_share",
            own_importance.alias("own"),
            child_weight,
        )

    @staticmethod
    def _with_branches(nodes: DataFrame) -> DataFrame:
        """Add the `importance` of the subtree rooted at each node.

        Importance is linear in the descendants, so each node contributes directly to all its
        ancestors and the number of shuffles is independent of tree depth.
        """
        mass = (col("own") * col("pages")).alias("mass")
        ancestors = nodes.select(
            col("node").alias("origin"),
            mass,
            posexplode("lineage").alias("height", "node"),
        )
        edge_weight = when(col("height") > 0, col("passes_on")).otherwise(1.0)
        path_weight = product(edge_weight).over(
            Window.partitionBy("origin").orderBy("height")
        )
        subtrees = (
            lookup_join(ancestors, nodes.select("node", "passes_on"), ["node"])
            .select("node", (col("mass") * path_weight).alias("mass"))
            .groupBy("node")
            .agg(F.sum("mass").alias("mass"))
        )
        # Round so that floating-point summation order does not push a node across a threshold.
        importance = F.round(col("mass") / col("pages"), 9).alias("importance")
        return nodes.join(subtrees, "node").select(
            "node", "chars", "link_share", importance
        )

    def _verdicts(self, layouts: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return a boolean mask (`kept`) of the nodes to keep in each layout."""
        layout_nodes = layouts.select(
            "layout", posexplode("nodes").alias("place", "own")
        )
        node_struct = struct(
            "place", "parent", "role", "title", "chars", "link_share", "importance"
        )
        return (
            lookup_join(
                layout_nodes.select("layout", "place", "own.*"), nodes, ["node"]
            )
            .groupBy("layout")
            .agg(sort_array(collect_list(node_struct)).alias("nodes"))
            .select(
                "layout",
                arrow_column(self._prune_all, _FLAGS_TYPE, "nodes").alias("kept"),
            )
        )

    def _prune_all(self, layouts: pa.Array) -> pa.Array:
        return pa.array([self._prune(nodes.as_py()) for nodes in layouts], _FLAGS_TYPE)

    def _prune(self, nodes: list[dict]) -> list[bool]:
        """Return the keep mask for one layout, pruning low-importance subtrees top-down.

        The content node with the most informative text is treated as the article body. Paths to
        the body and to important headlines are always kept.
        """
        roles = [node["role"] if self.trust_markup else Role.UNMARKED for node in nodes]
        content_scores = {
            index: node["importance"] * (1 if node["title"] else 1 - node["link_share"])
            for index, node in enumerate(nodes)
            if node["chars"] and roles[index] != Role.FURNITURE
        }
        if not content_scores:
            return [False] * len(nodes)

        def score_body_candidate(index: int) -> float:
            non_link_chars = nodes[index]["chars"] * (1 - nodes[index]["link_share"])
            return (
                non_link_chars
                * (nodes[index]["importance"] + 0.05)
                * (1 + 4 * roles[index])
            )

        body_index = max(content_scores, key=score_body_candidate)
        # If the articles themselves are duplicates, repetition does not indicate a template.
        pages_differ = nodes[body_index]["importance"] > 0.5
        protected = set()
        for index, importance in content_scores.items():
            if (
                index == body_index
                or nodes[index]["title"]
                and importance >= self.min_content
            ):
                while index >= 0:
                    protected.add(index)
                    index = nodes[index]["parent"]

        keep_mask = []
        for index, node in enumerate(nodes):
            if not node["chars"]:
                is_eligible = not pages_differ or node["importance"] >= self.min_branch
            elif index in content_scores and roles[index] >= roles[body_index]:
                score = (
                    content_scores[index] if pages_differ else 1 - node["link_share"]
                )
                is_eligible = score >= self.min_content
            else:
                is_eligible = False
            keep_mask.append(
                index in protected or is_eligible and keep_mask[node["parent"]]
            )
        return keep_mask
