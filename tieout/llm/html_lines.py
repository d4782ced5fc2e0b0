"""Parse an HTML page into text lines annotated with markup context. Runs on executors in linear time."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import accumulate

FURNITURE, LIKELY_FURNITURE, ARTICLE, MAIN = (
    "furniture",
    "likely furniture",
    "article",
    "main",
)

# Content category implied by each HTML tag or ARIA role. FURNITURE marks page boilerplate.
_TAG_ROLES = {
    **dict.fromkeys(
        "nav aside footer menu dialog button select label svg template".split(),
        FURNITURE,
    ),
    **dict.fromkeys(
        "navigation banner complementary contentinfo search alert alertdialog menubar".split(),
        FURNITURE,
    ),
    "form": LIKELY_FURNITURE,
    "article": ARTICLE,
    "main": MAIN,
}
# Keywords in class and id attributes that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share sidebar
    social sponsor sponsored subscribe widget""".split()
)
# Full-line labels that introduce comments, ads and teasers, in English, German, French and Spanish.
_BOILERPLATE_LABEL = re.compile(
    r"""(?:\d+\ )?(?:(?:reader\ |user\ )?comments|leave\ a\ (?:comment|reply)|kommentare|commentaires|comentarios
    |advertisement|sponsored(?:\ content|\ links)?|anzeige|publicité|publicidad
    |related\ (?:articles|posts|stories)|most\ (?:read|popular)|you\ (?:may|might)\ also\ like
    )(?:\ \(\d+\))?:?""",
    re.IGNORECASE | re.VERBOSE,
)
# A non-heading label only flags its container up to this text length, because articles continue after inline ads.
_MAX_ADVERT_CHARS = 200
# Layout containers, headings and the other block-level tags that start a new line.
_CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header main menu nav section".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | frozenset(
        """address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr legend li ol p pre summary table
    td th tr ul""".split()
    )
)
# Void elements, and the open elements that each start tag closes implicitly.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_END_TAGS = {
    tag: siblings
    for siblings in ({"li"}, {"dd", "dt"}, {"td", "th"})
    for tag in siblings
} | {"tr": {"td", "th", "tr"}}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    |<(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*+>|\Z)
    |<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    |<[!?/][^>]*+>?""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RELEVANT_ATTRIBUTES = re.compile("class|id|role|style", re.IGNORECASE)
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. ``size`` is its total text length and ``end`` is the index just past its last line.

    ``box`` is the nearest enclosing layout container and ``region`` is the enclosing article or main element.
    """

    tag: str
    parent: "Element | None" = None
    meaning: str | None = None
    size: int = 0
    end: int = 0
    has_headline: bool = False
    is_furniture: bool = False
    box: "Element | None" = None
    region: "Element | None" = None


@dataclass(slots=True)
class Line:
    """The text of one block. ``eligible`` is true unless the markup excludes the line from the article."""

    text: str
    element: Element
    only_links: bool
    eligible: bool = False


def page_lines(html: str) -> list[Line]:
    """Return non-empty lines in document order, with entities decoded and whitespace collapsed. Accepts any string."""
    elements, lines = _parse(html)
    for element in reversed(elements[1:]):
        element.parent.size += element.size
        element.parent.end = max(element.parent.end, element.end)
        element.parent.has_headline |= element.has_headline
    for element in elements[1:]:
        _inherit_parent_context(element, elements[0].size)
    candidates = [
        line
        for line, flagged in zip(lines, _flag_labelled_lines(lines))
        if not (flagged or line.element.is_furniture)
    ]
    regions = _find_main_regions(candidates)
    for line in candidates:
        is_menu = (
            line.only_links
            and not is_in_article(line.element)
            and line.element.tag not in _HEADING_TAGS
        )
        line.eligible = not is_menu and (not regions or line.element.region in regions)
    return lines


def is_in_article(element: Element) -> bool:
    """Return whether the markup declares the element to be part of an article."""
    return element.region is not None and element.region.meaning == ARTICLE


def _parse(html: str) -> tuple[list[Element], list[Line]]:
    """Parse HTML into block elements (parents first) and lines, ignoring unmatched end tags and inferring missing ones."""
    current = Element("")
    elements, lines, fragments, open_tags = [current], [], [], Counter()
    in_link, only_links, skip_stack = False, True, []

    def flush_line() -> None:
        nonlocal only_links
        if fragments and (text := " ".join("".join(fragments).split())):
            lines.append(Line(text, current, only_links))
            current.size, current.end = current.size + len(text), len(lines)
        fragments.clear()
        only_links = True

    def close_element() -> str:
        nonlocal current
        closed_tag, current = current.tag, current.parent
        open_tags[closed_tag] -= 1
        return closed_tag

    parts = [None, "", "", "", *_MARKUP.split(html.removeprefix("\ufeff"))]
    for closing, tag, attributes, text in zip(
        parts[1::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        tag = tag and tag.lower()
        category = (
            _classify_element(tag, attributes)
            if attributes and _RELEVANT_ATTRIBUTES.search(attributes)
            else _TAG_ROLES.get(tag)
        )
        if tag in _BLOCK_TAGS or tag == "template":
            flush_line()
            skip_stack.clear()
            if closing:
                while open_tags[tag] and close_element() != tag:
                    pass
            elif tag not in _VOID_TAGS:
                while current.tag == "p" or current.tag in _IMPLIED_END_TAGS.get(
                    tag, ()
                ):
                    close_element()
                current = Element(
                    tag, current, category, has_headline=tag == "h1" or category == MAIN
                )
                elements.append(current)
                open_tags[tag] += 1
        elif tag == "br":
            fragments.append(" ")
        elif skip_stack:
            # Skip inline boilerplate, such as a button, without splitting the surrounding line.
            if tag == skip_stack[-1] and closing:
                skip_stack.pop()
            elif tag == skip_stack[-1]:
                skip_stack.append(tag)
        elif category in (FURNITURE, LIKELY_FURNITURE) and not (
            closing or tag in _VOID_TAGS or attributes.endswith("/")
        ):
            skip_stack.append(tag)
        elif tag == "a":
            in_link = not closing and "href" in attributes.lower()
        if text and not skip_stack:
            fragments.append(
                unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
                if "&" in text
                else text
            )
            only_links = only_links and (in_link or not text.strip(" \t\r\n|/·»-"))
    flush_line()
    return elements, lines


def _classify_element(tag: str, attributes: str) -> str | None:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    declared_role = _TAG_ROLES.get(attrs.get("role", "").lower()) or _TAG_ROLES.get(tag)
    if (
        declared_role == FURNITURE
        or "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "")
    ):
        return FURNITURE
    words = {
        word.lower()
        for word in _WORD.findall(f"{attrs.get('class', '')} {attrs.get('id', '')}")
    }
    if declared_role in (ARTICLE, MAIN):
        return LIKELY_FURNITURE if "comment" in words else declared_role
    if (
        tag != "body"
        and tag not in _HEADING_TAGS
        and not words.isdisjoint(_BOILERPLATE_KEYWORDS)
    ):
        return LIKELY_FURNITURE
    return "header" if "header" in words and tag != "body" else declared_role


def _inherit_parent_context(element: Element, page_size: int) -> None:
    parent = element.parent
    # A header inside an article contains its headline. A form or a class such as "has-sidebar" may wrap a whole page.
    is_page_header = (
        "header" in (element.tag, element.meaning) and parent.region is None
    )
    wraps_page = (
        element.has_headline
        and element.tag != "header"
        and 2 * element.size > page_size
    )
    is_likely_boilerplate = (
        element.meaning == LIKELY_FURNITURE or is_page_header
    ) and not wraps_page
    element.is_furniture = (
        parent.is_furniture or element.meaning == FURNITURE or is_likely_boilerplate
    )
    element.box = element if element.tag in _CONTAINER_TAGS else parent.box
    element.region = (
        element
        if element.meaning in (ARTICLE, MAIN) and not is_in_article(parent)
        else parent.region
    )


def _flag_labelled_lines(lines: list[Line]) -> list[bool]:
    """Flag each line that is a boilerplate label, such as "Comments", or follows one in the same container.

    A heading followed by another of the same or higher rank in its container is treated as a regular section heading.
    """
    span_ends = [0] * len(lines)
    next_heading_idx = dict.fromkeys(_HEADING_TAGS, len(lines))
    for idx in reversed(range(len(lines))):
        line = lines[idx]
        tag, container = line.element.tag, line.element
        if (
            tag != "h1"
            and not container.is_furniture
            and _BOILERPLATE_LABEL.fullmatch(line.text)
        ):
            while container.parent and container.size == len(line.text):
                container = container.parent
            if tag in _HEADING_TAGS:
                span_ends[idx] = (
                    container.end if next_heading_idx[tag] >= container.end else 0
                )
            else:
                is_advert = (
                    container.size <= _MAX_ADVERT_CHARS
                    and not container.has_headline
                    and container is not container.region
                )
                span_ends[idx] = (
                    container.end if is_advert and not line.only_links else idx + 1
                )
        elif tag in _HEADING_TAGS and not container.is_furniture:
            next_heading_idx |= {
                heading_tag: idx for heading_tag in _HEADING_TAGS if heading_tag >= tag
            }
    return [idx < end for idx, end in enumerate(accumulate(span_ends, max))]


def _find_main_regions(lines: list[Line]) -> set[Element]:
    """Return the main content regions, preferring articles with a headline, then all articles, then the main element.

    Return an empty set if the only declared regions are teaser articles.
    """
    region_sizes = Counter()
    for line in lines:
        region_sizes[line.element.region] += len(line.text)
    declared_regions = {region for region in region_sizes if region}
    articles = {region for region in declared_regions if region.meaning == ARTICLE}
    if articles_with_headline := {region for region in articles if region.has_headline}:
        return articles_with_headline
    has_other_headline = any(line.element.tag == "h1" for line in lines)
    if articles and (
        not has_other_headline
        or 2 * sum(region_sizes[region] for region in articles) > region_sizes.total()
    ):
        return articles
    return declared_regions if declared_regions - articles else set()
