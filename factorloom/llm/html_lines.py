"""Parse HTML into one line per text block, with blank lines representing the layout.

Source line breaks are ignored, since many pages have none. Lines are derived from tags instead:
container boundaries, link-heavy blocks and boilerplate blocks all produce blank lines.
Parsing is linear in the page's length and tolerates malformed markup.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
      | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Numbers this long are not valid code points, and Python refuses to convert very long ones.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")

# HTML tags grouped by their role in a page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset figure footer form header html main "
    "menu nav section table td th".split()
)
_OPTIONAL_END_TAGS = frozenset("dd dt li td th tr".split())
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _OPTIONAL_END_TAGS
    | frozenset(
        "address blockquote caption dl figcaption h1 h2 h3 h4 h5 h6 hr ol p pre summary ul".split()
    )
)
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_MENU_TAGS = ("div", "li")
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template "
    "video".split()
)
_NON_WRAPPER_TAGS = _BOILERPLATE_TAGS - {"form"}
# Words that commonly indicate boilerplate in class, id and role attributes.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sidebar social sponsor sponsored subscribe widget".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_TRAILING_SECTION_HEADING = re.compile(
    r"(\d+ )?(reader )?(comments?|replies|responses|related \w+|leave a \w+)( \(\d+\))?:?",
    re.I,
)
_DESCRIPTIVE_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")
_MIN_WRAPPED_ARTICLE_CHARS = 200
# Blank lines at each boundary of a container of blocks. A text-only container gets just one.
_REGION_GAP = 3


@dataclass(eq=False)
class Element:
    """A parsed HTML element.

    ``style`` is a hash of the path of tags and classes from the root to the element.
    ``runs`` holds the indices of the page's text runs inside the element.
    """

    tag: str
    style: int = 0
    parent: "Element | None" = None
    block: "Element | None" = None
    container: "Element | None" = None
    article: "Element | None" = None
    in_link: bool = False
    is_furniture: bool = False
    has_headline: bool = False
    has_blocks: bool = False
    chars: int = 0
    runs: range = range(0)

    def encloses(self, other: "Element") -> bool:
        return self.parent is None or other.runs.start in self.runs

    def lineage(self) -> Iterator["Element"]:
        """Yield the element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


class Line(NamedTuple):
    text: str
    element: Element

    @property
    def is_headline(self) -> bool:
        return bool(self.text) and self.element.block.tag == "h1"

    @property
    def story(self) -> Element | None:
        """The ``<article>`` that contains the line, if any."""
        article = self.element.article
        return article if article and article.tag == "article" else None

    @property
    def region(self) -> Element:
        """The nearest enclosing container that has block-level children."""
        container = self.element.container
        return container if container.has_blocks else container.parent.container


def parse_page_lines(html: str) -> list[Line]:
    """Return the page's lines in order, with HTML entities decoded and whitespace collapsed."""
    return list(_blank_trailing_sections(_PageParser(html).lines()))


def _blank_trailing_sections(lines: Iterator[Line]) -> Iterator[Line]:
    """Blank out headings such as "Comments" and the rest of their containers."""
    trailing_section = None
    for line in lines:
        if not (trailing_section and trailing_section.encloses(line.element)):
            is_heading = line.element.block.tag in _HEADING_TAGS[1:]
            trailing_section = (
                line.region
                if is_heading and _TRAILING_SECTION_HEADING.fullmatch(line.text)
                else None
            )
        yield Line("", line.element) if trailing_section else line


def _build_line(runs: list[tuple[str, Element]]) -> Line | None:
    """Build a block's line: blank if it is boilerplate or mostly links, None if it has no text."""
    content_runs = [run for run in runs if not run[1].is_furniture] or runs
    text = " ".join("".join(part for part, _ in content_runs).split())
    element = content_runs[0][1]
    link_text = "".join(part for part, parent in content_runs if parent.in_link)
    is_prose = (
        element.block.tag == "h1"
        or element.article
        and element.block.tag not in _MENU_TAGS
    )
    is_menu = (
        link_text
        and not is_prose
        and _count_alphanumeric(link_text) > 0.7 * _count_alphanumeric(text)
    )
    return (
        Line("" if element.is_furniture or is_menu else text, element) if text else None
    )


def _count_alphanumeric(text: str) -> int:
    return sum(map(str.isalnum, text))


class _PageParser:
    def __init__(self, html: str):
        root = self._current = Element("", has_blocks=True)
        root.block = root.container = root
        self._elements = []
        self._open_tags = Counter()
        self._after_break = False
        # Text runs paired with their enclosing elements. None marks a block boundary.
        self._runs: list[tuple[str | None, Element]] = []

        position = 0
        for match in _MARKUP.finditer(html):
            self._add_text(html[position : match.start()])
            position = match.end()
            if match["closing"]:
                self._close(match["tag"].lower())
            elif match["tag"]:
                self._open(match["tag"].lower(), match["attributes"])
        self._add_text(html[position:])
        while self._current is not root:
            self._pop()
        self._runs.append((None, root))

        # A form or "sidebar-left" with a headline and enough text is a wrapper, not boilerplate.
        for element in self._elements:
            is_wrapper = (
                element.has_headline and element.chars > _MIN_WRAPPED_ARTICLE_CHARS
            )
            is_boilerplate = element.is_furniture and not (
                is_wrapper and element.tag not in _NON_WRAPPER_TAGS
            )
            element.is_furniture = is_boilerplate or element.parent.is_furniture

    def lines(self) -> Iterator[Line]:
        runs = []
        for text, element in self._runs:
            if text is not None:
                runs.append((text, element))
                continue
            if runs and (line := _build_line(runs)):
                yield line
            runs = []
            if element.tag in _CONTAINER_TAGS:
                yield from [Line("", element)] * (
                    _REGION_GAP if element.has_blocks else 1
                )

    def _add_text(self, source: str) -> None:
        if source:
            text = (
                unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", source))
                if "&" in source
                else source
            )
            self._runs.append((text, self._current))
            self._current.chars += 0 if self._current.in_link else len(text.strip())
            self._after_break &= text.isspace()

    def _open(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS:
            if self._current.block.tag == "p":
                self._close("p")
            if tag in _OPTIONAL_END_TAGS and self._current.block.tag == tag:
                self._close(tag)
        parent = self._current
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                # A single <br> is whitespace; two in a row end a paragraph.
                is_space = tag == "br" and not self._after_break
                self._runs.append((" ", parent) if is_space else (None, Element(tag)))
                self._after_break = True
            return

        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attrs)
        }
        style = hash((parent.style, tag, attrs.get("class")))
        element = Element(
            tag, style, parent, parent.block, parent.container, parent.article
        )
        element.in_link, element.has_headline = (
            parent.in_link or tag == "a",
            tag == "h1",
        )
        enclosing_tag = parent.article and parent.article.tag
        element.is_furniture = _is_boilerplate(tag, attrs, enclosing_tag)
        if tag in ("article", "main") and enclosing_tag != "article":
            element.article = element
        element.runs = range(len(self._runs), len(self._runs))
        if tag in _BLOCK_TAGS:
            element.block, parent.container.has_blocks = element, True
            element.container = element if tag in _CONTAINER_TAGS else parent.container
            self._runs.append((None, element))
        self._current = element
        self._elements.append(element)
        self._open_tags[tag] += 1
        if tag != "a" and raw_attrs.endswith("/"):
            self._pop()

    def _close(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        element, self._current = self._current, self._current.parent
        self._current.chars += element.chars
        self._current.has_headline |= element.has_headline
        self._open_tags[element.tag] -= 1
        if element.block is element:
            self._runs.append((None, element))
        element.runs = range(element.runs.start, len(self._runs))
        return element.tag


def _is_boilerplate(tag: str, attrs: dict[str, str], enclosing_tag: str | None) -> bool:
    """Check whether an element's tag or attributes mark it as boilerplate.

    Inside an article, a header is exempt because it holds the headline, and a nested article is
    treated as a comment.
    """
    exempt = {"header"} if enclosing_tag else set()
    if (
        tag in _BOILERPLATE_TAGS
        and tag not in exempt
        or tag == enclosing_tag == "article"
    ):
        return True
    if not attrs or tag in ("html", "body", "main"):
        return False
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        return True
    # Ignore a heading's id, which is usually a slug of its text.
    attr_names = ("class", "role") if tag in _HEADING_TAGS else ("class", "role", "id")
    for label in " ".join(attrs.get(name, "") for name in attr_names).split():
        words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", label)}
        keywords = words - ({"header"} if words & _ARTICLE_WORDS else exempt)
        if keywords & _BOILERPLATE_WORDS and not label.startswith(
            _DESCRIPTIVE_PREFIXES
        ):
            return True
    return False
