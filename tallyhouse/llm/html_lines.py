"""Strip HTML markup from a page, producing one line of text per block element."""

import html
import re
from collections import Counter
from dataclasses import dataclass

# The scope enclosing a line: the page (default), its main content, or an article.
PAGE, MAIN, ARTICLE = range(3)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)[^>]*+>?|\Z)
      | <[!?][^>]*+>?
      | <(?P<end>/?)(?P<name>[a-z][^\s/>]*+)
         (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,}+;?")

# Tags that end a line, tags with no content, and tags that close an open tag of the same name.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section"
    " summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICIT_CLOSE_TAGS = frozenset("dd dt li td th".split())

# Tags used for page layout rather than text structure.
_CONTAINER_TAGS = frozenset("article div main section td".split())

# Tags and class, id or role keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies footer header masthead menu nav navbar"
    " navigation newsletter notice popup promo related share sidebar social sponsor sponsored"
    " subscribe".split()
)

# Keywords of modifier classes, such as "has-sidebar" or "tag-cookies", which are not boilerplate.
_MODIFIER_KEYWORDS = frozenset("category has no tag with without".split())


@dataclass(slots=True)
class _Element:
    name: str = ""
    block: str = ""
    scope: int = PAGE
    in_link: bool = False
    furniture: frozenset = frozenset()
    first_line: int = 0


def page_lines(page: str) -> list[dict]:
    """Return a page's non-empty lines, excluding scripts, menus, adverts and other boilerplate.

    Each line has its ``text``, its ``scope``, an ``is_title`` flag, and a ``gap`` flag that is set
    if it follows a layout container boundary. Its ``weight`` is its length, or 0 if it is outside
    an article and is mostly link text. Unclosed, unmatched and misnested tags are tolerated.
    """
    reader, position = _LineReader(), 0
    for markup in _MARKUP.finditer(page):
        reader.add_text(page[position : markup.start()])
        position = markup.end()
        if markup["end"]:
            reader.close(markup["name"].lower())
        elif markup["name"]:
            reader.open(markup["name"].lower(), markup["attributes"])
    reader.add_text(page[position:])
    reader.end_line()
    return reader.lines


class _LineReader:
    def __init__(self):
        self.lines = []
        self._elements = [_Element()]
        self._open = Counter()
        self._pieces = []
        self._linked = 0
        self._gap = False

    def add_text(self, text: str) -> None:
        element = self._elements[-1]
        if text and not element.furniture:
            text = html.unescape(
                _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
            )
            self._pieces.append(text)
            if element.in_link and element.scope != ARTICLE:
                self._linked += len(" ".join(text.split()))

    def end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._elements[-1]
            self.lines.append(
                {
                    "text": text,
                    "weight": len(text) if 2 * self._linked <= len(text) else 0,
                    "scope": element.scope,
                    "gap": self._gap,
                    "is_title": element.block == "h1",
                }
            )
            self._gap = False
        self._pieces, self._linked = [], 0

    def open(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self.end_line()
            block = self._elements[-1].block
            if (
                block == "p"
                and name != "br"
                or block == name
                and name in _IMPLICIT_CLOSE_TAGS
            ):
                self.close(block)
        if (
            name not in _VOID_TAGS
            and not attributes.endswith((" /", '"/', "'/"))
            and attributes != "/"
        ):
            self._elements.append(
                _create_child_element(
                    self._elements[-1], name, attributes, len(self.lines)
                )
            )
            self._open[name] += 1

    def close(self, name: str) -> None:
        if name in _BLOCK_TAGS or name == "html":
            self.end_line()
        while self._open[name]:
            element = self._elements.pop()
            self._open[element.name] -= 1
            # A single-line container is treated as a paragraph, so it adds no gap.
            is_multiline = len(self.lines) - element.first_line > 1
            if (
                element.name in _CONTAINER_TAGS
                and is_multiline
                and self._elements[-1].scope != ARTICLE
            ):
                self.lines[element.first_line]["gap"] = self._gap = True
            if element.name == name:
                break


def _create_child_element(
    parent: _Element, name: str, attributes: str, first_line: int
) -> _Element:
    parsed_attrs = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(attributes)
    }
    role = parsed_attrs.get("role", name)
    scope = max(
        parent.scope, ARTICLE if role == "article" else MAIN if role == "main" else PAGE
    )
    boilerplate_markers = parent.furniture
    if parsed_attrs or name in _BOILERPLATE_TAGS:
        boilerplate_markers |= _find_boilerplate_markers(name, parsed_attrs)
    if role == "main":
        boilerplate_markers = frozenset()
    elif boilerplate_markers and role == "article":
        # Some sites wrap the whole page in one form.
        boilerplate_markers -= {"form"}
    elif boilerplate_markers and scope == ARTICLE and not parent.furniture:
        # Keep an article's own header, since it contains the title.
        boilerplate_markers -= {"header"}
    block = name if name in _BLOCK_TAGS else parent.block
    in_link = name == "a" and "href" in parsed_attrs or parent.in_link
    return _Element(name, block, scope, in_link, boilerplate_markers, first_line)


def _find_boilerplate_markers(name: str, attributes: dict[str, str]) -> set[str]:
    if name in ("html", "body"):
        return set()
    markers = {name} & _BOILERPLATE_TAGS | attributes.keys() & {"hidden"}
    if "display:none" in attributes.get("style", "").replace(" ", ""):
        markers.add("hidden")
    for token in " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split():
        words = {word.lower() for word in _NAME_PART.findall(token)}
        if not words & _MODIFIER_KEYWORDS:
            markers |= words & _BOILERPLATE_KEYWORDS
    return markers
