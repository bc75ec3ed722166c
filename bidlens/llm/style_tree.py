"""Main-text extraction with site style trees.

Based on Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (2003), which
treats content repeated across a site's pages as noise. The layout boxes of a host's pages are merged
by path into one tree. Each node gets two scores between 0 and 1, using its page count as the log base:

- *presentation*: the entropy of its styles, where a style is a sequence of children;
- *content*: one minus the mean entropy of its distinct text blocks' distributions over the pages.

A node has low importance if both scores are low. The tree is a DataFrame built with partial
aggregation, so no task has to hold all of a host's pages, however many there are.
"""

import re
from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from bidlens.llm.frames import (
    KEY_COLUMNS,
    join_skewed_groups,
    row_key,
    stage,
    sanitize_text,
)
from bidlens.llm.html_layout import Box, Layout
from bidlens.llm.tasks import Rows, map_rows
from bidlens.sources.workspace import stage_scope

# Broadcast threshold in tree nodes (about 25 MB per task). Larger trees use a shuffle join.
BROADCAST_NODES = 250_000

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:[wW]{3}\.)?(\[[^\]]*\]|[^/?#:\s]*)"
_NUMBER = re.compile(r"[0-9]+")
_NODE_SCHEMA = "_id long, _tag long, box int, node long, style long, blocks array<long>"


def extract_main_text(
    pages: DataFrame, threshold: float = 0.5, min_pages: int = 3
) -> DataFrame:
    """Return one row per page with its ``page_id``, ``url`` and extracted article ``text``.

    Subtrees with importance below ``threshold`` are pruned. Nodes on fewer than ``min_pages``
    distinct pages, or on a page without a host, can't be scored and default to important. Because
    rotating ads and user comments vary as much as articles do, importance is also weighted by the
    page's own markup. Links and elements marked as boilerplate get zero weight. So does text outside
    a declared article or, failing that, outside the title's box, provided that box holds most of the
    important text. The box with the most important text is always kept.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null, empty and boilerplate-only pages produce an empty string. Malformed HTML is
    parsed on a best-effort basis. Duplicate rows count once in the tree, but each gets an output row.
    """
    keyed = pages.select(
        *row_key("page_id", ("url", "html")),
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.lower(F.regexp_extract(sanitize_text("url"), _HOST_PATTERN, 1)).alias("host"),
        sanitize_text("html").alias("html"),
    )
    with stage_scope() as keep:
        parsed = map_rows(
            keyed.select(*KEY_COLUMNS, "host", "html").filter("host != ''"),
            _extract_nodes,
            _NODE_SCHEMA,
        )
        nodes = stage(parsed.dropDuplicates([*KEY_COLUMNS, "box"]))
        tree = stage(
            _build_style_tree(nodes, max(min_pages, 2)).filter("importance < 1")
        )
        if tree.count() <= BROADCAST_NODES:
            lookup = dict(tree.select("node", "importance").collect())
            scored = keyed.withColumn("ratings", F.lit(None).cast("map<long, double>"))
        else:
            lookup, scored = {}, keyed.join(
                stage(_get_importances_by_page(nodes, tree), keep), KEY_COLUMNS, "left"
            )
    broadcast_lookup = pages.sparkSession.sparkContext.broadcast(lookup)

    def prune_pages(rows: Rows) -> Rows:
        for page_id, url, host, html, ratings in rows:
            layout, importance_by_node = Layout(html), (
                dict(ratings) if ratings else broadcast_lookup.value
            )
            importances = [
                importance_by_node.get(node, 1.0)
                for node in _hash_box_paths(host, layout.boxes)
            ]
            is_content = _content_box_mask(layout.boxes, importances, threshold)
            yield page_id, url, "\n".join(
                text for box, text in layout.blocks if is_content[box]
            )

    prune_input = scored.select("page_id", "url", "host", "html", "ratings")
    return map_rows(prune_input, prune_pages, "page_id long, url string, text string")


def _extract_nodes(pages: Rows) -> Rows:
    """Yield one row per box of each page, with its style tree node id, style hash and block hashes."""
    for *key, host, html in pages:
        layout = Layout(html)
        block_hashes: list[set[int]] = [set() for _ in layout.boxes]
        for box, text in layout.blocks:
            # Normalize numbers so that dates and counters don't make template text look unique.
            block_hashes[box].add(_hash(_NUMBER.sub("0", text)))
        for i, node in enumerate(_hash_box_paths(host, layout.boxes)):
            style_hash = _hash(" ".join(layout.boxes[i].style))
            yield *key, i, node, style_hash, np.fromiter(block_hashes[i], np.int64)


def _hash_box_paths(host: str, boxes: list[Box]) -> list[int]:
    """Hash each box's path, rooted at the host. Siblings with the same signature are distinguished by position."""
    sibling_counts = Counter((box.parent, box.signature) for box in boxes)
    seen: Counter[tuple[int, str]] = Counter()
    paths: list[int] = []
    for box in boxes:
        key = (box.parent, box.signature)
        parent_path = paths[box.parent] if paths else host
        seen[key] += 1
        paths.append(
            _hash(f"{parent_path}/{box.signature} {seen[key]}/{sibling_counts[key]}")
        )
    return paths


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) - 2**63


def _build_style_tree(nodes: DataFrame, min_pages: int) -> DataFrame:
    """Compute the ``importance`` of each node that appears on at least ``min_pages`` pages."""
    count = F.col("count")
    styles = nodes.groupBy("node", "style").count().groupBy("node")
    style_stats = styles.agg(
        F.sum(count).alias("pages"), F.sum(count * F.log(count)).alias("sameness")
    )
    blocks = nodes.select("node", F.explode("blocks").alias("block")).groupBy(
        "node", "block"
    )
    content_stats = (
        blocks.count().groupBy("node").agg(F.avg(F.log(count)).alias("spread"))
    )

    def divide_by_log_pages(value: Column) -> Column:
        return F.coalesce(F.try_divide(value, F.log("pages")), F.lit(0.0))

    presentation = 1 - divide_by_log_pages(F.col("sameness") / F.col("pages"))
    content = 1 - divide_by_log_pages(F.col("spread"))
    # Round so that floating-point summation order across partitions can't push a node over a threshold.
    importance = F.round(1 - (1 - presentation) * (1 - content), 6).alias("importance")
    tree = style_stats.filter(F.col("pages") >= min_pages).join(
        content_stats, "node", "left"
    )
    return tree.select("node", "pages", importance)


def _get_importances_by_page(nodes: DataFrame, tree: DataFrame) -> DataFrame:
    """Return a ``ratings`` map from node to importance for each page."""
    scored = join_skewed_groups(
        nodes.select(*KEY_COLUMNS, "node"), tree, ["node"], "pages", KEY_COLUMNS
    ).dropna()
    entries = F.collect_list(F.struct("node", "importance"))
    return scored.groupBy(*KEY_COLUMNS).agg(
        F.map_from_entries(entries).alias("ratings")
    )


def _content_box_mask(
    boxes: list[Box], importances: list[float], threshold: float
) -> list[bool]:
    """Return a mask of the boxes whose direct text is kept.

    A subtree's importance is the mean importance of all its characters. Subtrees are pruned whole,
    except for those containing the page's main box, which are only filtered internally.
    """
    eligible = _eligible_box_mask(boxes)
    chars = [
        box.chars * is_eligible
        for box, is_eligible in zip(boxes, eligible, strict=True)
    ]
    non_link_chars = [
        max(count - box.link_chars, 0) for box, count in zip(boxes, chars, strict=True)
    ]
    scores = [
        count * importance
        for count, importance in zip(non_link_chars, importances, strict=True)
    ]
    scores = [
        score * in_subtree
        for score, in_subtree in zip(
            scores, _title_subtree_mask(boxes, scores), strict=True
        )
    ]
    main_index = max(range(len(boxes)), key=lambda i: (scores[i], non_link_chars[i]))

    subtree_chars = _subtree_sums(boxes, chars)
    subtree_scores = _subtree_sums(boxes, scores)
    contains_main = _subtree_sums(boxes, [i == main_index for i in range(len(boxes))])
    keep_subtree = {-1: True}
    for i, box in enumerate(boxes):
        is_important = subtree_scores[i] >= threshold * subtree_chars[i]
        keep_subtree[i] = keep_subtree[box.parent] and (
            is_important or contains_main[i] > 0
        )
    is_content = [
        eligible[i] and keep_subtree[i] and scores[i] >= threshold * chars[i]
        for i in range(len(boxes))
    ]
    is_content[main_index] = non_link_chars[main_index] > 0
    return is_content


def _eligible_box_mask(boxes: list[Box]) -> list[bool]:
    """Return a mask of the boxes that can be article content according to the page's markup.

    Some sites wrap the whole page in a form, or in a container named after an adjacent sidebar. If
    excluding boilerplate leaves no non-link text, boxes that wrap the article or all other boxes
    are exempted.
    """
    article_counts = _subtree_sums(boxes, [box.is_article for box in boxes])
    subtree_chars = _subtree_sums(boxes, [box.chars for box in boxes])
    for exempt_wrappers in (False, True):
        allowed = {-1: True}
        for i, box in enumerate(boxes):
            is_wrapper = (
                article_counts[i] > 0
                or box.chars < subtree_chars[i] == subtree_chars[0]
            )
            is_exempt = exempt_wrappers and is_wrapper
            allowed[i] = allowed[box.parent] and (is_exempt or not box.is_furniture)
        if text_boxes := [
            b for j, b in enumerate(boxes) if allowed[j] and b.chars > b.link_chars
        ]:
            break
    has_article = any(box.in_article for box in text_boxes)
    return [
        allowed[i] and (box.in_article or not has_article)
        for i, box in enumerate(boxes)
    ]


def _title_subtree_mask(boxes: list[Box], scores: list[float]) -> list[bool]:
    """Return a mask of the smallest subtree that contains a title and most of the important text.

    Sibling subtrees with the same signature are included. If there is no title, all boxes are.
    """
    title_lengths = _subtree_sums(boxes, [box.title_chars for box in boxes])
    body_scores = _subtree_sums(
        boxes, [max(scores[i] - box.title_chars, 0) for i, box in enumerate(boxes)]
    )
    candidates = (
        i
        for i, length in enumerate(title_lengths)
        if length and 2 * body_scores[i] > body_scores[0]
    )
    root = boxes[max(candidates, default=0)]
    in_subtree = {-1: False}
    for i, box in enumerate(boxes):
        matches_root = (box.parent, box.signature) == (root.parent, root.signature)
        in_subtree[i] = matches_root or in_subtree[box.parent]
    return [in_subtree[i] or box.in_article for i, box in enumerate(boxes)]


def _subtree_sums(boxes: list[Box], values: list[float]) -> list[float]:
    """Sum ``values`` over each box and all its descendants."""
    sums = list(values)
    for i in range(len(boxes) - 1, 0, -1):
        sums[boxes[i].parent] += sums[i]
    return sums
