"""DOM-based heuristics for detecting boilerplate and locating a page's main content."""

import re
from collections import Counter, defaultdict
from itertools import accumulate

from tallymill.llm.html_blocks import Block, Element, is_hidden

# Tags, landmark roles, and words in class names and ids that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner comment complementary contentinfo dialog form menu menubar "
    "navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies copyright disclaimer discussion foot footer gdpr legal login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related replies reply respond share sharing side sidebar signup social sponsor sponsored "
    "subscribe teaser toolbar topbar widget".split()
)
# Full class names and ids that indicate the article.
_ARTICLE_NAME = re.compile(
    r"(article|entry|main|post|story)([-_]*(body|content|text))?|content", re.IGNORECASE
)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names with these prefixes describe an element's features or topic, not its role.
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")
HEADINGS = frozenset(f"h{level}" for level in range(1, 7))
_BYLINE_TAGS = frozenset("address article div footer header".split())
# An element with more blocks than this is more likely an article than a comment.
_POST_BLOCKS = 8
_BYLINE_CHARS = 70
_NOTICE_CHARS = 500
_LIST_PARTS = frozenset(
    "blockquote dl hgroup li ol table tbody tfoot thead tr ul".split()
)


def find_containers(blocks: list[Block]) -> list[Element]:
    """Return each block's nearest enclosing element that is not itself running text."""
    containers, cache = [], {}
    for block in blocks:
        element, visited = block.element, []
        while element not in cache and _is_running_text(element):
            visited.append(element)
            element = element.parent
        container = cache.get(element, element)
        cache.update(dict.fromkeys(visited, container))
        containers.append(container)
    return containers


def _is_running_text(element: Element) -> bool:
    if element.tag in ("td", "th") or (element.tag == "div" and not element.attributes):
        return len(element.span) == 1 and element.parent.tag not in ("html", "body")
    return element.tag in ("p", "pre", "dd", "dt", *HEADINGS, *_LIST_PARTS)


def _find_bylined_post_containers(
    blocks: list[Block], elements: list[Element]
) -> set[Element]:
    """Find containers holding only an optional title and posts that each start with a byline.

    This detects reader comments and teasers that lack descriptive class names or ids.
    """
    posts_by_parent = defaultdict(list)
    for element in elements:
        if (
            element.tag in ("article", "div", "li")
            and 1 < len(element.span) <= _POST_BLOCKS
        ):
            byline, *rest = blocks[element.first : element.end]
            tag = byline.element.tag
            has_byline = tag in _BYLINE_TAGS or (byline.links and tag not in HEADINGS)
            has_headline = any(block.element.tag == "h1" for block in rest)
            if has_byline and len(byline.text) < _BYLINE_CHARS and not has_headline:
                posts_by_parent[element.parent].append(element)

    def is_thread(container: Element, posts: list[Element]) -> bool:
        num_other_blocks = len(container.span) - sum(len(post.span) for post in posts)
        has_title = num_other_blocks == 1 and blocks[
            container.first
        ].element.tag in HEADINGS - {"h1"}
        if len(posts) == 1:
            return has_title and len(posts[0].span) <= 3
        return (has_title or not num_other_blocks) and len(
            set(map(_element_signature, posts))
        ) == 1

    candidates = (
        parent for parent in posts_by_parent if len(parent.span) < len(blocks)
    )
    return {
        container
        for container in candidates
        if is_thread(container, posts_by_parent[container])
    }


def find_boilerplate(blocks: list[Block], elements: list[Element]) -> set[Element]:
    """Return the elements whose markup indicates boilerplate, including their descendants."""
    cumulative_h1s = [0, *accumulate(block.element.tag == "h1" for block in blocks)]
    cumulative_chars = [0, *accumulate(len(block.text) for block in blocks)]
    boilerplate = _find_bylined_post_containers(blocks, elements)
    in_article = set()
    for element in elements[1:]:
        if _is_marked_article(element) or element.parent in in_article:
            in_article.add(element)
        words = {
            word.lower()
            for name in _names(element)
            for word in _NAME_WORDS.findall(name)
        }
        is_header = element not in in_article and "header" in {element.tag, *words}
        is_candidate = (
            is_header
            or element.tag == "form"
            or not words.isdisjoint(_BOILERPLATE_NAMES)
        )
        # A form, or an element with a name like "sidebar-layout", may wrap the whole page.
        has_headline = cumulative_h1s[element.end] > cumulative_h1s[element.first]
        text_fraction = (
            cumulative_chars[element.end] - cumulative_chars[element.first]
        ) / max(cumulative_chars[-1], 1)
        is_page_wrapper = element.tag in ("body", "main") or (
            text_fraction > 0.5 and has_headline and not is_header
        )
        if (
            element.parent in boilerplate
            or element.tag in _BOILERPLATE_TAGS
            or element.attributes.get("role") in _BOILERPLATE_ROLES
            or is_hidden(element.attributes)
            or (is_candidate and not is_page_wrapper)
        ):
            boilerplate.add(element)
    return boilerplate


def find_articles(
    blocks: list[Block],
    elements: list[Element],
    boilerplate: set[Element],
    is_prose: list[bool],
) -> list[Element]:
    """Return the elements that contain the article, using the strongest available signal."""
    candidates = [el for el in elements if el not in boilerplate and el.span]
    weights = (
        len(b.text) * (b.element not in boilerplate) * (1 - b.link_density)
        for b in blocks
    )
    prefix_sums = [0, *accumulate(weights)]
    prose_chars = Counter()
    for block, container, is_prose_block in zip(
        blocks, find_containers(blocks), is_prose
    ):
        prose_chars[container] += len(block.text) * is_prose_block

    def text_fraction(element: Element) -> float:
        return (prefix_sums[element.end] - prefix_sums[element.first]) / max(
            prefix_sums[-1], 1
        )

    headings = [el for el in candidates if el.tag in ("h1", "h2") and text_fraction(el)]
    headline = min(headings, key=lambda el: el.tag, default=None)
    is_main_headline = headline and (headline.tag == "h1" or len(headings) == 1)
    signals = (
        [el for el in candidates if el.tag == "article"],
        [el for el in candidates if _is_marked_article(el)],
        (
            _find_headline_container(headline, blocks, is_prose)
            if is_main_headline
            else []
        ),
        [el for el in candidates if any(map(_ARTICLE_NAME.fullmatch, _names(el)))],
        _find_main_prose_containers(prose_chars, len(blocks)),
    )
    for rank, matches in enumerate(map(_outermost_elements, signals)):
        with_headline = [el for el in matches if headline and headline.first in el.span]
        if with_headline and rank < 2 and (headline.tag == "h1" or len(matches) == 1):
            return with_headline
        # A weak signal must cover enough of the text, unless all other prose could be notices.
        if sum(map(text_fraction, matches)) >= 0.25 or (
            with_headline and max(prose_chars.values()) <= _NOTICE_CHARS
        ):
            return matches
    return []


def _find_headline_container(
    headline: Element, blocks: list[Block], is_prose: list[bool]
) -> list[Element]:
    """Find the smallest element below the body containing the headline and the next text block."""

    def is_text(index: int) -> bool:
        return blocks[index].element.tag == "p" or is_prose[index]

    text_index = next(filter(is_text, range(headline.end, len(blocks))), None)
    if text_index is None:
        return []
    while text_index not in headline.span:
        headline = headline.parent
    return [] if len(headline.span) == len(blocks) else [headline]


def _find_main_prose_containers(prose_chars: Counter, num_blocks: int) -> list[Element]:
    """Find the container with the most prose, plus others with the same tag and class.

    Return an empty list if that container spans the whole page.
    """
    largest = max(+prose_chars, key=prose_chars.get, default=None)
    if largest is None or len(largest.span) == num_blocks:
        return []
    has_class = "class" in largest.attributes
    if len(largest.span) == 1 and not has_class:
        return []
    matches = (
        el
        for el in (prose_chars if has_class else +prose_chars)
        if _element_signature(el) == _element_signature(largest)
    )
    return sorted(matches, key=lambda el: (el.first, -el.end))


def _outermost_elements(elements: list[Element]) -> list[Element]:
    outermost = []
    for element in elements:
        if not outermost or element.first >= outermost[-1].end:
            outermost.append(element)
    return outermost


def _is_marked_article(element: Element) -> bool:
    semantic_attrs = element.attributes.get("role"), element.attributes.get("itemprop")
    return not {"article", "main", "articleBody"}.isdisjoint(
        {element.tag, *semantic_attrs}
    )


def _element_signature(element: Element) -> tuple:
    return element.tag, element.attributes.get("class")


def _names(element: Element) -> list[str]:
    class_and_id = (
        f"{element.attributes.get('class') or ''} {element.attributes.get('id') or ''}"
    )
    return [
        name for name in class_and_id.split() if not name.startswith(_MODIFIER_PREFIXES)
    ]
