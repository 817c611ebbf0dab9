"""Extract the main content of a web page using tag-path ratios.

An article's blocks share a few tag paths with high text and punctuation density. Both features are
aggregated per path, smoothed over neighbouring paths and combined, and paths above a threshold are
selected as content (based on Wu et al., "Web News Extraction via Path Ratios", 2013).

Boilerplate hints such as an ``aside`` tag or a ``comments`` class lower a path's weight rather than
filter it out. They are ignored on elements that wrap the page or its top-scoring path.
"""

import math
import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.llm.columns import with_struct_fields
from shortlist.llm.html_blocks import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    TextBlock,
    ContentWeight,
    TagPath,
    parse_blocks,
)
from shortlist.llm.tasks import as_list, apply_text_udf

_PUNCTUATION_RE = re.compile("[.,;:!?…、。，；：！？،؟।]")
# Fraction of a feature value propagated to a child container and to the parent, respectively.
_INWARD_DECAY = 0.8
_OUTWARD_DECAY = 0.55
# Weights for text outside the section that contains the title.
_OUTSIDE_DECLARED_WEIGHT = 0.1
_OUTSIDE_INFERRED_WEIGHT = 0.45
_MIN_PROSE_SHARE = 0.2
# The score of a short sentence. Boilerplate-only pages score below it and yield no content.
_MIN_PENALIZED_PROSE = 50

_PathValues = dict[TagPath, float]


def with_main_text(pages_df: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Add or replace ``text`` with the main content of the full ``html``, one block per line.

    Character references are decoded, and whitespace within a block is collapsed. Null, empty or
    content-free pages yield ''. Malformed markup is tolerated, and runtime is linear in page length.
    All rows are preserved, no shuffle is needed, and empty input returns no rows.
    ``threshold`` is a fraction of the page's highest path score.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(html, threshold) for html in as_list(html_batch)],
            pa.string(),
        )

    return with_struct_fields(
        pages_df,
        F.struct(apply_text_udf(extract_batch, "html", "string").alias("text")),
    )


def extract_main_text(
    html: str, threshold: float = 0.25, use_names: bool = True
) -> str:
    """Extract the main content of a single page."""
    blocks, paths = parse_blocks(html, use_names)
    if not _find_title_path(blocks, _path_weights(paths)):
        _restore_wrapper_weights(blocks, paths)
    scores = path_scores(blocks, paths)
    best_path = max(reversed(paths), key=lambda path: scores[path])
    if penalized_paths := [
        path
        for path in best_path.lineage()
        if path.doubt < ContentWeight.NONE and scores[best_path]
    ]:
        for path in penalized_paths:
            path.doubt = ContentWeight.NONE
        scores = path_scores(blocks, paths)

    min_score = threshold * max(scores.values())
    selected_indices = [
        i
        for i, b in enumerate(blocks)
        if scores[b.path] >= min_score > 0 and not _is_navigation(b)
    ]
    # The title often sits just outside the article's container.
    first_index = min(selected_indices, default=0)
    if (
        first_index
        and blocks[first_index].path.tag != "h1"
        and _find_title_path([blocks[first_index - 1]], _path_weights(paths))
    ):
        selected_indices.insert(0, first_index - 1)
    return "\n".join(blocks[i].text for i in selected_indices)


def path_scores(blocks: list[TextBlock], paths: list[TagPath]) -> _PathValues:
    """Score each path as the product of its smoothed text length and punctuation features."""
    path_weights = _path_weights(paths)
    proximity_weights = _title_proximity_weights(blocks, paths, path_weights)
    features = _path_features(
        blocks, {path: path_weights[path] * proximity_weights[path] for path in paths}
    )
    lengths, punctuation = (
        _smooth_feature(feature, paths, path_weights) for feature in features
    )
    scores = {path: lengths[path] * punctuation[path] for path in paths}
    return {
        path: (
            score
            if path_weights[path] > ContentWeight.FURNITURE
            or score >= _MIN_PENALIZED_PROSE
            else 0.0
        )
        for path, score in scores.items()
    }


def _path_weights(paths: list[TagPath]) -> _PathValues:
    """Return the minimum content weight along each path."""
    weights = {}
    for path in paths:
        weights[path] = min(weights.get(path.parent, 1.0), path.doubt.value)
    return weights


def _find_title_path(
    blocks: list[TextBlock], path_weights: _PathValues
) -> TagPath | None:
    title_paths = (block.path for block in blocks if block.path.tag == "h1")
    return next(
        (path for path in title_paths if path_weights[path] > ContentWeight.FURNITURE),
        None,
    )


def _subtree_prose_totals(
    blocks: list[TextBlock], paths: list[TagPath], weights: _PathValues
) -> _PathValues:
    prose_totals = dict.fromkeys(paths, 0.0)
    for block in blocks:
        if not block.is_link and block.path.tag not in HEADING_TAGS:
            prose_totals[block.path] += len(block.text) * weights[block.path]
    for path in reversed(paths[1:]):
        prose_totals[path.parent] += prose_totals[path]
    return prose_totals


def _restore_wrapper_weights(blocks: list[TextBlock], paths: list[TagPath]) -> None:
    """Clear the boilerplate penalty on elements that wrap the whole page.

    Some sites wrap the page in a form, or in a layout element named after its sidebar. A wrapper is
    an element that contains an ``h1`` or ``h2`` and most of the non-comment prose.
    """
    non_comment_mask = {
        path: float(weight > ContentWeight.THREAD)
        for path, weight in _path_weights(paths).items()
    }
    prose_totals = _subtree_prose_totals(blocks, paths, non_comment_mask)
    paths_with_heading = {
        block.path for block in blocks if block.path.tag in ("h1", "h2")
    }
    for path in reversed(paths):
        if path in paths_with_heading:
            paths_with_heading.add(path.parent)
            if 2 * prose_totals[path] > prose_totals[paths[0]]:
                path.doubt = ContentWeight.NONE


def _title_proximity_weights(
    blocks: list[TextBlock], paths: list[TagPath], path_weights: _PathValues
) -> _PathValues:
    """Return weights that penalize paths outside the section containing the title.

    That section is the enclosing ``article`` or ``main``. The fallback, with a weaker penalty, is
    the title's nearest ancestor containing at least ``_MIN_PROSE_SHARE`` of the page's prose.
    """
    prose_totals = _subtree_prose_totals(blocks, paths, path_weights)
    ancestors = (_find_title_path(blocks, path_weights) or paths[0]).lineage()
    declared_sections = [
        (path, _OUTSIDE_DECLARED_WEIGHT)
        for path in ancestors
        if path.tag in ("article", "main")
    ]
    min_prose = _MIN_PROSE_SHARE * prose_totals[paths[0]]
    inferred_sections = [
        (path, _OUTSIDE_INFERRED_WEIGHT)
        for path in ancestors
        if prose_totals[path] >= min_prose
    ]
    title_section, outside_weight = (declared_sections or inferred_sections)[0]
    weights = {}
    for path in paths:
        weights[path] = (
            1.0 if path is title_section else weights.get(path.parent, outside_weight)
        )
    return weights


def _path_features(
    blocks: list[TextBlock], weights: _PathValues
) -> tuple[_PathValues, _PathValues]:
    """Return weighted text length and punctuation features per path, excluding link blocks.

    Each total is divided by the square root of the block count. This gives the geometric mean of the
    total and the per-block average, so neither many short fragments nor one long notice outweighs
    an article.
    """
    texts_by_path = defaultdict(list)
    for block in blocks:
        if not block.is_link:
            texts_by_path[block.path].append(block.text)
    lengths, punctuation = {}, {}
    for path, texts in texts_by_path.items():
        joined_text = "".join(texts)
        scale = weights[path] / math.sqrt(len(texts))
        lengths[path] = len(joined_text) * scale
        # Add a length-based baseline, since verse and some writing systems have little punctuation.
        punctuation[path] = (
            len(_PUNCTUATION_RE.findall(joined_text)) + len(joined_text) / 100
        ) * scale
    return lengths, punctuation


def _smooth_feature(
    feature: _PathValues, paths: list[TagPath], path_weights: _PathValues
) -> _PathValues:
    """Propagate the maximum feature value to nearby paths, decaying at each container boundary.

    Headings, lists and quotations thus inherit the value of adjacent paragraphs. There is no decay
    within an ``article`` element, and no propagation between top-level containers. Values inherited
    by boilerplate paths are scaled by their weight.
    """
    values = {path: feature.get(path, 0.0) for path in paths}
    root, *descendants = paths
    in_article = {root: False}
    for path in descendants:
        in_article[path] = in_article[path.parent] or path.parent.tag == "article"

    def get_propagation_factor(path: TagPath, decay: float) -> float:
        if path.tag not in CONTAINER_TAGS or in_article[path]:
            return 1
        return 0 if path.parent is root else decay

    for path in reversed(descendants):
        values[path.parent] = max(
            values[path.parent],
            values[path] * get_propagation_factor(path, _OUTWARD_DECAY),
        )
    for path in descendants:
        inherited = values[path.parent] * get_propagation_factor(path, _INWARD_DECAY)
        if path_weights[path] <= ContentWeight.FURNITURE:
            inherited *= path_weights[path] / path_weights[path.parent]
        values[path] = max(values[path], inherited)
    return values


def _is_navigation(block: TextBlock) -> bool:
    """Return whether a block is mostly links and is not a paragraph or heading."""
    return (
        block.is_link and block.path.tag != "p" and block.path.tag not in HEADING_TAGS
    )
