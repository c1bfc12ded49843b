"""Extract the main text of web pages by scoring the element tree.

Paragraphs are scored by length and comma count, and scores propagate to ancestors with decaying
weights. Each container's score is discounted by its link density. The highest-scoring container
is selected, along with any siblings that score well or look like prose.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tallyframe.columns import ColumnOrName
from tallyframe.llm.corpus import to_valid_utf8
from tallyframe.llm.html_blocks import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Element,
    TextRun,
    parse_page,
)

# Boilerplate indicators: tag names, and words in a class, id or role attribute.
BOILERPLATE_TAGS = set(
    """aside audio button canvas dialog footer header menu nav object select svg template
    video""".split()
)
BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    disclaimer disqus foot footer gdpr header masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo related replies reply share sharing side sidebar social
    sponsor sponsored subscribe toolbar widget""".split()
)
# Headings that mark their container as boilerplate, regardless of its attributes.
BOILERPLATE_HEADING = re.compile(
    r"(?i)(?:\d+ |readers?'? )?(?:comments?|replies|responses)(?: \(\d+\))?"
    r"|leave a (?:comment|reply)|related(?: articles| posts| stories)?|advertisement"
)
# Words that indicate article content.
CONTENT_WORDS = set("article content entry main post story".split())
# Words for page wrappers, and boilerplate words that describe their layout ("page-sidebar-left").
FRAME_WORDS = set("container content layout main page site wrap wrapper".split())
LAYOUT_WORDS = set("ad ads banner footer header menu nav navbar side sidebar".split())

ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
CONTENT_BONUS = 25
SIBLING_SHARE, SIBLING_POINTS = 0.2, 10
PROSE_LINKS, MENU_LINKS = 0.25, 0.5
PROSE_LENGTH = 80

_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Modifier classes such as "has-sidebar" and "comments-open" do not describe the element's role.
_MODIFIER_CLASS = re.compile(
    r"\b(?:(?:has|with|no|tag|category)-\S+|comments-(?:open|enabled)\b)"
)
_HIDING_STYLE = re.compile(
    r"(?i)(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)"
)


def main_text(page: ColumnOrName) -> Column:
    """Extract the article from HTML as text blocks in document order, separated by blank lines.

    Character references are decoded and whitespace within each block is collapsed. Null, empty and
    boilerplate-only pages return an empty string. Malformed or truncated markup is parsed on a
    best-effort basis. Ties between containers are broken by document order.
    """

    @arrow_udf("string")
    def extract_articles(pages: pa.Array) -> pa.Array:
        return pa.array([extract_article(page.as_py()) for page in pages], pa.string())

    return extract_articles(to_valid_utf8(page))


def extract_article(page: str) -> str:
    elements, runs_by_block = parse_page(page)
    names = {element: _names(element) for element in elements}
    flagged_by_heading = _find_boilerplate_by_heading(runs_by_block)
    wrappers = _find_content_wrappers(elements, names)
    boilerplate = _find_boilerplate(elements, names, flagged_by_heading, wrappers)
    if not wrappers and boilerplate.issuperset(
        prose_blocks := _find_prose_blocks(runs_by_block)
    ):
        boilerplate = _find_boilerplate(
            elements,
            names,
            flagged_by_heading,
            _find_layout_containers(elements, names, prose_blocks),
        )

    blocks, size, link_size = [], Counter(), Counter()
    for runs in runs_by_block:
        runs = [(element, text) for element, text in runs if element not in boilerplate]
        if text := " ".join("".join(text for _, text in runs).split()):
            block = runs[0][0].block
            blocks.append((block, text))
            size[block] += len(text)
            link_size[block] += sum(
                len(" ".join(run.split())) for node, run in runs if node.in_link
            )
    if not blocks:
        return ""
    for element in reversed(elements[1:]):
        size[element.parent] += size[element]
        link_size[element.parent] += link_size[element]
    link_density = {
        element: link_size[element] / (size[element] or 1) for element in elements
    }

    scores = {
        element: raw_score * (1 - link_density[element])
        for element, raw_score in _score_elements(blocks, size, names).items()
    }
    selected = _select_best_with_siblings(blocks, scores, link_density)
    for element in elements:
        is_container = (
            element.block is element
            and element.tag not in PARAGRAPH_TAGS | {"td", "th"}
        )
        if element.parent in selected and not (
            is_container and link_density[element] > MENU_LINKS
        ):
            selected.add(element)
    return "\n\n".join(text for block, text in blocks if block in selected)


def _score_elements(
    blocks: list[tuple[Element, str]], size: Counter, names: dict[Element, set[str]]
) -> Counter:
    scores, headline_containers = Counter(), set()
    for block, text in blocks:
        # Treat an element that contains only this text as a paragraph, regardless of its tag.
        is_paragraph = size[block] == len(text) and not names[block] & CONTENT_WORDS
        is_paragraph = block.parent and (is_paragraph or block.tag in PARAGRAPH_TAGS)
        container = block.parent.block if is_paragraph else block
        comma_count = sum(map(text.count, ",\uff0c\u3001\u060c"))
        block_score = min(len(text) / 25, 1) + comma_count + min(len(text) / 100, 3)
        for weight, ancestor in zip(ANCESTOR_WEIGHTS, _self_and_ancestors(container)):
            scores[ancestor] += weight * block_score
        if block.tag == "h1" and size[container] > 3 * len(text):
            headline_containers.add(container)
    for element in scores:
        content_signals = bool(names[element] & CONTENT_WORDS) + (
            element.tag == "article"
        )
        content_signals += element in headline_containers and element.tag not in (
            "",
            "body",
        )
        scores[element] += CONTENT_BONUS * content_signals
    return scores


def _select_best_with_siblings(
    blocks: list[tuple[Element, str]],
    scores: dict[Element, float],
    link_density: dict[Element, float],
) -> set[Element]:
    """Select the highest-scoring container and its qualifying siblings.

    An `article` is assumed to be complete, so its siblings must have the same tag and attributes.
    """
    best = max(scores, key=scores.get)
    if scores[best] <= 0:
        return set()
    threshold = max(SIBLING_POINTS, SIBLING_SHARE * scores[best])
    # Expand the selection to the enclosing article, if there is one.
    best = next(
        (element for element in _self_and_ancestors(best) if element.tag == "article"),
        best,
    )
    is_article = best.tag == "article"

    candidates = set()
    for element, score in scores.items():
        matches_best = (element.tag, element.attributes) == (best.tag, best.attributes)
        is_continuation = (
            matches_best
            and not is_article
            and (best.attributes or best.tag == "section")
        )
        if is_continuation or (score >= threshold and (matches_best or not is_article)):
            candidates.add(element)
    for block, text in () if is_article else blocks:
        is_prose = block.tag == "p" and (len(text) > PROSE_LENGTH or text[-1] in ".!?")
        if is_prose or block.tag in HEADING_TAGS:
            candidates.add(block)
        # An h1 whose wrapper is directly under the body is more likely the site name.
        if block.tag == "h1" and best.parent and best.parent.tag not in ("", "body"):
            candidates.add(block.parent)
    siblings = (element for element in candidates if element.parent is best.parent)
    return {
        best,
        *(element for element in siblings if link_density[element] < PROSE_LINKS),
    }


def _find_boilerplate_by_heading(runs_by_block: list[list[TextRun]]) -> set[Element]:
    """Return containers that start with a boilerplate heading such as "3 comments"."""
    flagged, seen = set(), set()
    for runs in runs_by_block:
        block, text = (
            runs and runs[0][0].block,
            "".join(text for _, text in runs).strip(),
        )
        if text:
            is_title = (
                block.tag in HEADING_TAGS - {"h1"} and block.parent.block not in seen
            )
            if is_title and BOILERPLATE_HEADING.fullmatch(text):
                flagged.add(block.parent.block)
            seen.update(
                list(
                    takewhile(
                        lambda element: element not in seen, _self_and_ancestors(block)
                    )
                )
            )
    return flagged


def _find_content_wrappers(
    elements: list[Element], names: dict[Element, set[str]]
) -> set[Element]:
    """Return elements marked as the main content or headline, along with their ancestors."""
    wrappers = set()
    for element in reversed(elements):
        is_headline = element.tag == "h1" and names[element.parent] & CONTENT_WORDS
        if (
            is_headline
            or element.tag == "main"
            or "<main>" in names[element]
            or element in wrappers
        ):
            wrappers |= {element, element.parent}
    return wrappers


def _find_prose_blocks(runs_by_block: list[list[TextRun]]) -> list[Element]:
    """Return the element of each block with more than `PROSE_LENGTH` non-link characters."""
    return [
        runs[0][0].block
        for runs in runs_by_block
        if sum(len(text.strip()) for element, text in runs if not element.in_link)
        > PROSE_LENGTH
    ]


def _find_layout_containers(
    elements: list[Element], names: dict[Element, set[str]], prose_blocks: list[Element]
) -> set[Element]:
    """Return forms and layout elements, outside any article, that contain most prose blocks.

    An element must contain at least two prose blocks to qualify.
    """
    prose_counts = Counter(prose_blocks)
    for element in reversed(elements[1:]):
        prose_counts[element.parent] += prose_counts[element]
    # Elements containing more than half of the blocks form a single ancestor chain.
    containers = (
        element
        for element in elements
        if prose_counts[element] > max(len(prose_blocks) / 2, 1)
    )
    return {
        element
        for element in takewhile(
            lambda container: container.tag != "article", containers
        )
        if element.tag == "form" or names[element] & FRAME_WORDS
        if names[element] & BOILERPLATE_WORDS <= LAYOUT_WORDS
    }


def _find_boilerplate(
    elements: list[Element],
    names: dict[Element, set[str]],
    flagged_by_heading: set[Element],
    wrappers: set[Element],
) -> set[Element]:
    """Return boilerplate elements and their descendants.

    Forms and elements flagged only by name or heading are exempt if they are in `wrappers` or
    contain the body. Headings in an article's own header are also exempt.
    """
    body_and_ancestors = set()
    for element in reversed(elements):
        if element.tag in ("", "body") or element in body_and_ancestors:
            body_and_ancestors |= {element, element.parent}
    boilerplate = set()
    article_elements = set()
    article_headers = set()
    for element in elements:
        parent = element.parent
        if element.tag == "article" or parent in article_elements:
            article_elements.add(element)
        if (
            "header" in names[element]
            and parent in article_elements
            and parent not in boilerplate
        ):
            article_headers.add(element)
        in_boilerplate = parent in boilerplate and not (
            parent in article_headers and element.tag in HEADING_TAGS
        )
        is_suspected = (
            element.tag == "form"
            or element in flagged_by_heading
            or names[element] & BOILERPLATE_WORDS
        )
        is_definite = element.tag in BOILERPLATE_TAGS or "<hidden>" in names[element]
        is_exempt = element in wrappers or element in body_and_ancestors
        if in_boilerplate or is_definite or (is_suspected and not is_exempt):
            boilerplate.add(element)
    return boilerplate


def _names(element: Element) -> set[str]:
    """Return the tag, the words in class, id and role, and any `<hidden>` or `<main>` markers."""
    names = {element.tag}
    # In code blocks and tables, classes such as "comment" and "header" are only for styling.
    if element.block.tag in ("pre", "thead", "tr", "th"):
        return names
    for name, value in _ATTRIBUTE.findall(element.attributes):
        name, value = name.lower(), value.strip("\"'")
        if (name, value) in (("role", "main"), ("itemprop", "articleBody")):
            names.add("<main>")
        if name in ("class", "role") or (
            name == "id" and element.tag not in HEADING_TAGS
        ):
            value = _MODIFIER_CLASS.sub("", value)
            names.update(map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", value)))
        elif name == "hidden" or (name == "style" and _HIDING_STYLE.search(value)):
            names.add("<hidden>")
    return names


def _self_and_ancestors(block: Element) -> Iterator[Element]:
    """Yield a block element and its block-level ancestors, innermost first."""
    while block:
        yield block
        block = block.parent and block.parent.block
