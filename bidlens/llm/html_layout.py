"""A lenient HTML parser that extracts layout boxes and their text blocks.

A *box* is a layout container, such as a ``div``, or any block element with a class, id or role.
Plain paragraphs, headings and list items are treated as content of the enclosing box.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

BOX_TAGS = frozenset(
    "article aside center details dialog div dl fieldset footer form header main menu nav ol "
    "section table ul".split()
)
BLOCK_TAGS = BOX_TAGS | frozenset(
    "address blockquote caption dd dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup legend li p pre "
    "summary tbody td tfoot th thead tr".split()
)

# Elements with no readable article content. They are skipped up to their end tag, and an unclosed
# script or style element extends to the end of the page.
CODE_TAGS = frozenset(("script", "style"))
SKIPPED_TAGS = CODE_TAGS | frozenset(
    "audio button canvas iframe noscript object select svg template textarea title video".split()
)

# Tags, and words in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright footer masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)

# Reader comments are often marked up as separate articles.
_COMMENT_WORDS = frozenset(("comment", "reply"))

# Drop inline elements only if they are hidden or adverts, since other names may just be styling.
_INLINE_WRAPPERS = frozenset(("ins", "small", "span"))
_ADVERT_WORDS = frozenset("ad ads advert advertisement adverts sponsored".split())

# A heading's id is an anchor generated from its text, so it doesn't indicate the heading's role.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Open elements that each start tag implicitly closes, because their end tags are optional.
_IMPLIED_END_TAGS = {
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "li": ("p", "li"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_END_TAGS = {tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in SKIPPED_TAGS}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Class names that describe a box's state or topic, as in "has-sidebar" or "tag-social".
_QUALIFIER = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass
class Box:
    """A layout element. ``style`` lists the signatures or tags of its child elements, in order."""

    parent: int
    signature: str
    is_furniture: bool = False
    is_article: bool = False
    in_article: bool = False
    style: list[str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    title_chars: int = 0


class Layout:
    """A parsed page: ``boxes``, parents first, and ``blocks`` as (box index, text) in order."""

    def __init__(self, html: str):
        self.boxes = [Box(parent=-1, signature="body")]
        self.blocks: list[tuple[int, str]] = []
        self._open: list[tuple[str, int]] = [("", 0)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._in_link = False
        self._muted_depth = 0

        pos, unclosed_tags = 0, set()
        html = html.removeprefix("\ufeff")
        while markup := _MARKUP.search(html, pos):
            if markup.start() > pos:
                self._add_text(html[pos : markup.start()])
            pos = markup.end()
            closing_slash, tag, attributes = markup.groups("")
            if (tag := tag.lower()) not in SKIPPED_TAGS:
                self._add_tag(tag, bool(closing_slash), attributes)
            elif (
                not closing_slash
                and not attributes.endswith("/")
                and tag not in unclosed_tags
            ):
                if end_tag := _END_TAGS[tag].search(html, pos):
                    pos = end_tag.end()
                elif tag in CODE_TAGS:
                    pos = len(html)
                else:
                    unclosed_tags.add(tag)
        self._add_text(html[pos:])
        self._end_block()

    def _add_text(self, raw_text: str) -> None:
        if self._muted_depth:
            return
        text = (
            unescape(_NUMERIC_CHAR_REFERENCE.sub(r"&#\1", raw_text))
            if "&" in raw_text
            else raw_text
        )
        self._parts.append(text)
        if self._in_link:
            self.boxes[self._open[-1][1]].link_chars += len(" ".join(text.split()))

    def _add_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not is_end_tag and "href" in attributes.lower()
        elif tag in _INLINE_WRAPPERS and not attributes.endswith("/"):
            if self._muted_depth:
                self._muted_depth += -1 if is_end_tag else 1
            elif attributes and not is_end_tag:
                attr_map = _parse_attributes(attributes)
                self._muted_depth = int(
                    _is_hidden(attr_map)
                    or bool(_extract_name_words(attr_map) & _ADVERT_WORDS)
                )
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag in BLOCK_TAGS:
            self._end_block()
            if not is_end_tag:
                self._start_element(tag, attributes)
            elif self._open_tags[tag]:
                self._in_link = False
                while self._end_element() != tag:
                    pass

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            box_index = self._open[-1][1]
            self.blocks.append((box_index, text))
            self.boxes[box_index].chars += len(text)
            if self._open[-1][0] == "h1":
                self.boxes[box_index].title_chars += len(text)
        self._parts.clear()

    def _start_element(self, tag: str, attributes: str) -> None:
        while self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self._end_element()
        box_index = self._open[-1][1]
        box = (
            self._box(tag, attributes, box_index)
            if attributes or tag in BOX_TAGS
            else None
        )
        self.boxes[box_index].style.append(box.signature if box else tag)
        if box:
            box_index = len(self.boxes)
            self.boxes.append(box)
        self._open.append((tag, box_index))
        self._open_tags[tag] += 1

    def _end_element(self) -> str:
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        self._muted_depth = 0
        return tag

    def _box(self, tag: str, attributes: str, parent_index: int) -> Box | None:
        """Build the box for an element, or return None if the element doesn't start one."""
        attr_map = _parse_attributes(attributes)
        if tag in _HEADINGS:
            attr_map.pop("id", None)
        words = _extract_name_words(attr_map)
        is_hidden = _is_hidden(attr_map)
        if not (words or is_hidden or tag in BOX_TAGS):
            return None
        in_article = self.boxes[parent_index].in_article
        is_article = tag in ("article", "main") or attr_map.get("role") == "main"
        # A header inside an article holds its title, so it doesn't count as a page header.
        is_page_header = (tag == "header" or "header" in words) and not in_article
        has_boilerplate_name = not words.isdisjoint(
            _COMMENT_WORDS if is_article else BOILERPLATE_WORDS
        )
        is_boilerplate = (
            tag in BOILERPLATE_TAGS
            or tag == "form"
            or is_page_header
            or has_boilerplate_name
        )
        signature = ".".join([tag, *sorted(words)])
        in_article |= is_article
        return Box(
            parent_index, signature, is_boilerplate or is_hidden, is_article, in_article
        )


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }


def _extract_name_words(attr_map: dict[str, str]) -> set[str]:
    """Extract the words in class, id, role and itemprop, ignoring digits as they vary by page."""
    names = " ".join(
        attr_map.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    return {word.lower() for word in _NAME_WORD.findall(_QUALIFIER.sub("", names))}


def _is_hidden(attr_map: dict[str, str]) -> bool:
    return "hidden" in attr_map or bool(_HIDDEN_STYLE.search(attr_map.get("style", "")))
