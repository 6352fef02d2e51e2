"""Extract the main text of web pages using tag-path ratios (Wu, Li, Hu and Wu, 2013).

Article paragraphs share one root-to-leaf tag path and have high text and punctuation density;
menus, notices and adverts are on other paths with low density. Each page is processed
independently: text statistics are aggregated per path, the ratios are combined into one score,
scores are smoothed over neighbouring paths to keep headings and lists with their paragraphs, and
blocks on paths scoring above a threshold are extracted as content.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from orderloom.llm.html_blocks import (
    CONTROL_TAGS,
    LAYOUT_TAGS,
    SUBHEADING_TAGS,
    Block,
    Page,
    TagPath,
    parse_page,
)
from orderloom.llm.tasks import map_texts

_PUNCTUATION = re.compile("[.,;:!?…、。，；：！？،؟।]")

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = CONTROL_TAGS | frozenset(
    "aside dialog footer form header menu nav".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot
    footer gdpr header hidden legal login masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo recommended related replies reply respond responses search
    share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
# Boilerplate keywords that also match inside compound names such as `commentlist`.
_BOILERPLATE_STEM = re.compile(
    "advert|comment(?!ar)|cookie|footer|menu|newsletter|sidebar"
)
# Tags and keywords that indicate the article itself or its enclosing content area.
_STORY_WORDS = frozenset("article entry post story".split())
_ARTICLE_TAGS = frozenset({"article", "main"})
_ARTICLE_WORDS = _STORY_WORDS | {"content", "main"}

_MAX_LINK_DENSITY = 0.5
_MAX_BYLINE_LENGTH = 40
_MARKED_ARTICLE_BONUS = 3.0
_HEADLINE_BONUS = 3.0
_DECAY_PER_CONTAINER = 0.3
_DECAY_INSIDE_ARTICLE = 0.9


@dataclass
class _PathStats:
    """Aggregate statistics for the blocks on one path."""

    blocks: int = 0
    length: int = 0
    linked: int = 0
    punctuation: int = 0

    def fused(self) -> float:
        """Return the non-link text length, weighted by text and punctuation per block."""
        non_link_length = self.length - self.linked
        return (
            non_link_length
            * (non_link_length / self.blocks * (1 + self.punctuation / self.blocks))
            ** 0.25
        )


def _aggregate_path_stats(page: Page) -> dict[TagPath, _PathStats]:
    path_stats = defaultdict(_PathStats)
    for block in page.blocks:
        stats = path_stats[block.path]
        stats.blocks += 1
        stats.length += len(block.text)
        stats.linked += block.linked
        stats.punctuation += len(_PUNCTUATION.findall(block.text))
    return dict(path_stats)


def _find_subtree_paths(
    page: Page, predicate: Callable[[TagPath], object]
) -> set[TagPath]:
    subtree_paths = set()
    for path in page.paths:
        if path.parent in subtree_paths or predicate(path):
            subtree_paths.add(path)
    return subtree_paths


def _boilerplate_markers(path: TagPath) -> set[str]:
    """Return the tag and keywords that mark a path's last element as boilerplate."""
    stems = _BOILERPLATE_STEM.findall(" ".join(path.words))
    return {path.tag} & _BOILERPLATE_TAGS | path.words & _BOILERPLATE_WORDS | {*stems}


def _is_article(path: TagPath) -> bool:
    return path.tag in _ARTICLE_TAGS or bool(path.words & _ARTICLE_WORDS)


def _find_headline(page: Page) -> TagPath | None:
    """Return the path of the `h1` inside story markup, or None unless there is exactly one."""
    story_paths = _find_subtree_paths(
        page, lambda path: path.tag == "article" or path.words & _STORY_WORDS
    )
    h1_paths = [path for path in story_paths if path.tag == "h1"]
    return h1_paths[0] if sum(path.elements for path in h1_paths) == 1 else None


def _aggregate_subtree_stats(
    page: Page, path_stats: dict[TagPath, _PathStats]
) -> dict[TagPath | None, Counter]:
    """Aggregate statistics over each path's subtree. The None key holds the page totals."""
    subtree_stats = defaultdict(Counter)
    for path in reversed(page.paths):
        counts = subtree_stats[path]
        if path in path_stats:
            counts["plain"] += path_stats[path].length - path_stats[path].linked
            counts["linked"] += path_stats[path].linked
        if path.tag in ("main", "h1", "p"):
            counts[path.tag] += path.elements
        if _is_article(path) and not _boilerplate_markers(path):
            counts["article"] += path.elements
        subtree_stats[path.parent].update(counts)
    return subtree_stats


def _is_wrapper(path: TagPath, subtree_counts: Counter, page_counts: Counter) -> bool:
    """Check whether an element contains `main`, or most of the page and all its article markers."""
    has_most_content = (
        2 * subtree_counts["plain"] > page_counts["plain"]
        and 2 * subtree_counts["p"] > page_counts["p"]
    )
    marker = (
        "h1"
        if page_counts["h1"] or "comment" in _boilerplate_markers(path)
        else "article"
    )
    return subtree_counts["main"] > 0 or (
        has_most_content and subtree_counts[marker] == page_counts[marker] > 0
    )


def _find_boilerplate_paths(
    page: Page, path_stats: dict[TagPath, _PathStats], headline: TagPath | None
) -> set[TagPath]:
    """Return the paths in subtrees marked as boilerplate, plus the headings of link lists.

    Markers are ignored on wrappers, such as a form around the whole page. The story's headline is
    kept even when it is inside a header.
    """
    subtree_stats = _aggregate_subtree_stats(page, path_stats)
    markers_by_path = defaultdict(set)
    for path in page.paths:
        parent_counts = subtree_stats[path.parent]
        if (
            path.tag in SUBHEADING_TAGS
            and parent_counts["linked"] > parent_counts["plain"]
            and not parent_counts["p"]
        ):
            markers_by_path[path] = {"menu"}
        elif (markers := _boilerplate_markers(path)) and not _is_wrapper(
            path, subtree_stats[path], subtree_stats[None]
        ):
            markers_by_path[path] = markers
    boilerplate_paths = _find_subtree_paths(page, markers_by_path.get)
    if headline in _find_subtree_paths(
        page, lambda path: markers_by_path[path] - {"header"}
    ):
        return boilerplate_paths
    return boilerplate_paths - {headline}


def _map_paths_to_containers(
    page: Page, boilerplate_paths: set[TagPath]
) -> dict[TagPath, TagPath]:
    """Map each path to its innermost non-boilerplate layout element."""
    containers = {}
    for path in page.paths:
        is_container = path.tag in LAYOUT_TAGS and path not in boilerplate_paths
        containers[path] = path if is_container else containers[path.parent]
    return containers


def _find_comment_like_elements(
    candidates: dict[TagPath, _PathStats],
) -> dict[TagPath, int]:
    """Count, per path, repeated elements that start with a short line followed by longer text.

    This detects reader comments by structure (a name or date, then a body) regardless of class.
    """
    has_byline_by_path, comment_counts = {}, {}
    for path, stats in candidates.items():
        is_short = stats.length <= _MAX_BYLINE_LENGTH * stats.blocks
        for item_path in (path, path.parent):
            if item_path and item_path.tag in ("div", "li") and item_path.elements > 2:
                is_byline = is_short and path.tag not in SUBHEADING_TAGS
                has_byline = has_byline_by_path.setdefault(
                    item_path, is_byline and stats.blocks >= item_path.elements
                )
                if has_byline and not is_short:
                    comment_counts[item_path] = item_path.elements
    return comment_counts


def _pool_container_scores(
    page: Page,
    candidates: dict[TagPath, _PathStats],
    containers: dict[TagPath, TagPath],
    comment_counts: dict[TagPath, int],
) -> Counter:
    """Sum the path scores for each container.

    Repeated containers and list items, such as teasers, are down-weighted, and comment-like
    elements are averaged. Containers that hold the headline or are in article markup are boosted.
    """
    article_paths = _find_subtree_paths(page, _is_article)
    scores = Counter()
    for path, stats in candidates.items():
        bonus = _MARKED_ARTICLE_BONUS if path in article_paths else 1
        item_path = (
            path.parent if path.parent and path.parent.tag == "li" else containers[path]
        )
        repetition_penalty = (
            comment_counts.get(path.parent)
            or comment_counts.get(path)
            or item_path.elements**0.5
        )
        scores[containers[path]] += bonus * stats.fused() / repetition_penalty
    for container in {containers[path] for path in candidates if path.tag == "h1"}:
        scores[container] *= _HEADLINE_BONUS
    return scores


def _find_story_sections(
    candidates: dict[TagPath, _PathStats],
    containers: dict[TagPath, TagPath],
    comment_counts: dict[TagPath, int],
) -> dict[TagPath, set[TagPath]]:
    """Map each story to the unnamed containers that hold its paragraphs.

    A story is a container that has a story keyword or holds the only headline. If one of the
    unnamed containers holds the headline, it is the story itself and its siblings are not sections.
    """
    headline_containers = {containers[path] for path in candidates if path.tag == "h1"}
    sections_by_story = defaultdict(set)
    for container in {
        path.parent for path in candidates if path.tag == "p"
    } - comment_counts.keys():
        if container.tag == "div" and not container.words:
            story = containers[container.parent]
            if story.words & _STORY_WORDS or (
                story.parent and headline_containers == {story}
            ):
                sections_by_story[story].add(container)
    return {
        story: sections
        for story, sections in sections_by_story.items()
        if not sections & headline_containers
    }


def _equalize_section_scores(
    scores: Counter, sections_by_story: dict[TagPath, set[TagPath]]
) -> Counter:
    """Return the scores with each story and its sections raised to its highest section score."""
    equalized_scores = scores.copy()
    for story, sections in sections_by_story.items():
        max_score = max(scores[section] for section in sections)
        for container in (story, *sections):
            equalized_scores[container] = max(equalized_scores[container], max_score)
    return equalized_scores


def _smooth_scores(
    page: Page,
    scores: Counter,
    containers: dict[TagPath, TagPath],
    comment_counts: dict[TagPath, int],
) -> Counter:
    """Propagate scores between containers, decaying at each boundary and keeping the maximum.

    Scores decay more slowly inside an article, around table data cells, and when propagating up
    from containers that act as paragraphs.
    """
    scores, decay_factors = scores.copy(), {}
    article_paths = _find_subtree_paths(page, lambda path: path.tag == "article")
    parents = {path.parent for path in page.paths}
    paragraph_containers = {
        containers[path]
        for path in page.paths
        if path.tag == "p" and path.parent not in comment_counts
    }
    comment_lists = {
        containers[comment] for comment in comment_counts if comment.tag == "li"
    } - paragraph_containers
    comment_threads = comment_lists | {
        comment for comment in comment_counts if comment.parent.tag != "article"
    }
    for path in page.paths[1:]:
        if containers[path] is path:
            in_article_body = (
                path.parent in article_paths
                and path.tag != "article"
                and path not in comment_threads
            )
            is_data_cell = (
                path.tag == "td" and scores[path] < scores[containers[path.parent]]
            )
            decay_factors[path] = (
                _DECAY_INSIDE_ARTICLE
                if in_article_body or is_data_cell
                else _DECAY_PER_CONTAINER
            )
    for container, decay in reversed(decay_factors.items()):
        is_paragraph_like = (
            container.tag == "div"
            and container.elements > 2
            and container not in parents
        )
        upward_decay = _DECAY_INSIDE_ARTICLE if is_paragraph_like else decay
        scores[containers[container.parent]] = max(
            scores[containers[container.parent]], upward_decay * scores[container]
        )
    for container, decay in decay_factors.items():
        scores[container] = max(
            scores[container], decay * scores[containers[container.parent]]
        )
    return scores


def _is_menu_entry(block: Block, stats: _PathStats) -> bool:
    """Check whether both the block and its path exceed the maximum link density."""
    return (
        min(block.linked / len(block.text), stats.linked / stats.length)
        > _MAX_LINK_DENSITY
    )


def main_text(html: str, threshold: float = 0.5) -> str:
    """Return the space-joined blocks on paths scoring at least `threshold` times the top score."""
    page = parse_page(html)
    path_stats = _aggregate_path_stats(page)
    headline = _find_headline(page)
    boilerplate_paths = _find_boilerplate_paths(page, path_stats, headline)
    candidates = {
        path: stats
        for path, stats in path_stats.items()
        if path not in boilerplate_paths
    }
    containers = _map_paths_to_containers(page, boilerplate_paths)
    comment_counts = _find_comment_like_elements(candidates)
    pooled_scores = _equalize_section_scores(
        _pool_container_scores(page, candidates, containers, comment_counts),
        _find_story_sections(candidates, containers, comment_counts),
    )
    scores = _smooth_scores(page, pooled_scores, containers, comment_counts)
    min_score = threshold * max(scores.values(), default=0)
    min_score_by_tag = {"h1": min_score / _HEADLINE_BONUS}
    content_paths = {
        path
        for path in candidates
        if scores[containers[path]] >= min_score_by_tag.get(path.tag, min_score)
    }
    return " ".join(
        block.text
        for block in page.blocks
        if block.path in content_paths
        and (
            block.path is headline or not _is_menu_entry(block, candidates[block.path])
        )
    )


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add a `text` column by mapping `main_text` over the full `html` of each row.

    Null, empty or boilerplate-only pages produce an empty string, and paths with tied scores are
    treated equally. Duplicate rows are preserved, an existing `text` column is overwritten, and
    empty input produces empty output.
    """

    def extract_batch(raw_pages: list[bytes]) -> pa.Array:
        decoded_pages = (
            raw_page.decode("utf-8-sig", "replace") for raw_page in raw_pages
        )
        return pa.array(
            [main_text(html, threshold) for html in decoded_pages], pa.string()
        )

    return pages.withColumn("text", map_texts("html", extract_batch, "string"))
