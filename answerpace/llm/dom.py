"""Parse HTML pages, including malformed ones, into a single flat table of DOM nodes.

Nodes are created for the page root, block elements, selected inline elements, and each text run
between them. They are numbered in document order, so a subtree is a contiguous range of indices.
"""

import re
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache
from html import unescape

# HTML tags that create a node, by node kind. All except controls start a new text block.
_TAGS_BY_KIND = {
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th caption",
    "quotation": "blockquote pre figure figcaption",
    "division": "div section center details summary",
    "article": "article",
    "main": "main",
    "header": "header",
    "footer": "footer address",
    "nav": "nav menu",
    "aside": "aside dialog",
    "form": "form fieldset legend",
    "control": "button label select",
}
# Void elements, and elements whose content is never rendered as page text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = (
    "script style title textarea noscript template iframe svg object video audio canvas"
)
_IGNORED_TAGS = frozenset(["html", "head", "body"])
# Open elements that each start tag implicitly closes, apart from paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Common keywords in class, id, role and similar attributes, grouped by hint category.
HINT_WORDS = {
    "content": "article articlebody body content entry main post prose story text",
    "comments": "comment comments commentlist discussion disqus feedback replies reply responses",
    "advert": "ad ads adsense adslot advert advertisement advertising promo sponsor sponsored",
    "notice": "alert consent cookie cookies dialog gdpr modal notice overlay paywall popup",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination toolbar",
    "masthead": "banner hdr header logo masthead top topbar",
    "footer": "bottom colophon contentinfo copyright foot footer ftr legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "social": "follow share sharing social tags",
    "form": "form login newsletter search signup subscribe",
    "byline": "author byline dateline meta",
}

NODE_KINDS = ["page", "text", "inline", *_TAGS_BY_KIND]
HINTS = [*HINT_WORDS, "hidden"]
PAGE, TEXT, _INLINE, _CONTROL = (
    NODE_KINDS.index(k) for k in ("page", "text", "inline", "control")
)
_KIND_BY_TAG = {
    tag: NODE_KINDS.index(kind)
    for kind, tags in _TAGS_BY_KIND.items()
    for tag in tags.split()
}
_HINT_BIT_BY_WORD = {
    w: 1 << HINTS.index(h) for h, words in HINT_WORDS.items() for w in words.split()
}
_INLINE_HINT_MASK = sum(
    1 << HINTS.index(hint) for hint in ("advert", "social", "hidden")
)
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# Every alternative also terminates at end of input, so malformed HTML cannot cause a quadratic scan.
_TAG_ATTRIBUTES_PATTERN = r"""[^>=]*(?:=\s*(?:"[^"]*"|'[^']*')?[^>=]*)*"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:-->|\Z))
    |({_NON_TEXT_TAGS.replace(" ", "|")})(?![\w-])(?![^>]*/>).*?(?:</\1\s*>|\Z)
    |(/?)([a-z][^\s/>]*)({_TAG_ATTRIBUTES_PATTERN})>?
    |[!?/][^>]*>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS_PATTERN = re.compile(r"(?<![\w-])(?:has|with|no|is|category|tag)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


@lru_cache(maxsize=4096)
def _parse_hint_mask(attributes: str) -> int:
    """Return a bitmask of the :data:`HINTS` found in a start tag's attributes."""
    hint_mask = 0
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name in ("class", "id", "role", "itemprop", "aria-label"):
            # Ignore state classes such as "has-sidebar", which do not describe the element itself.
            for word in _NAME_PART_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", value)):
                hint_mask |= _HINT_BIT_BY_WORD.get(word.lower(), 0)
        elif (
            name == "hidden" or name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            hint_mask |= 1 << HINTS.index("hidden")
    return hint_mask


class DomForest:
    """The DOM nodes of a batch of pages, stored as parallel lists.

    ``parents`` is -1 for a page root. ``runs`` lists the text nodes as ``(node, block, text, link
    character count, tag count)``; runs with the same ``block`` form one line. ``fields`` holds the
    parent node of each input field.
    """

    def __init__(self, pages: Iterable[str]):
        self.parents = []
        self.kinds = []
        self.hints = []
        self.runs = []
        self.fields = []
        self._block, self._pieces, self._linked = 0, [], 0
        for html in pages:
            self._read(html)

    def _read(self, html: str) -> None:
        # The stack holds (tag, owning node, enclosing block tag) for each open element.
        self._stack, self._open = [("", self._add(-1, PAGE, 0), "")], Counter()
        parts = _MARKUP_PATTERN.split(html.lstrip("\ufeff"))
        self._pieces.append(parts[0])
        for is_end_tag, tag, attributes, text in zip(
            *(parts[group::5] for group in range(2, 6))
        ):
            if tag and (tag := tag.lower()) not in _IGNORED_TAGS:
                if is_end_tag:
                    self._close(tag)
                else:
                    self._start(tag, attributes)
            if text:
                self._pieces.append(text)
                self._linked += len(text) if self._open["a"] else 0
        self._end_run(ends_block=True)

    def _add(self, parent: int, kind: int, hint_mask: int) -> int:
        self.parents.append(parent)
        self.kinds.append(kind)
        self.hints.append(hint_mask)
        return len(self.kinds) - 1

    def _end_run(self, ends_block: bool) -> None:
        if self._pieces:
            text = "".join(self._pieces)
            if "&" in text:
                text = unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text))
            if text and not text.isspace():
                node = self._add(self._stack[-1][1], TEXT, 0)
                self.runs.append(
                    [node, self._block, text, self._linked, len(self._pieces)]
                )
            elif self.runs and not self.runs[-1][2].endswith(" "):
                self.runs[-1][2] += " "
            self._pieces, self._linked = [], 0
        self._block += ends_block

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._end_run(ends_block=True)
            elif tag == "input":
                self.fields.append(self._stack[-1][1])
            return
        kind = _KIND_BY_TAG.get(tag, _INLINE)
        hint_mask = _parse_hint_mask(attributes) if attributes else 0
        is_block = kind not in (_INLINE, _CONTROL)
        if is_block:
            self._close("p")
            tags_to_close = (
                _HEADING_TAGS
                if tag == "p" or tag in _HEADING_TAGS
                else _IMPLIED_END_TAGS.get(tag, ())
            )
            while self._stack[-1][2] in tags_to_close:
                self._close(self._stack[-1][2])
        _, node, block_tag = self._stack[-1]
        if kind != _INLINE or hint_mask & _INLINE_HINT_MASK:
            self._end_run(is_block)
            node = self._add(node, kind, hint_mask)
        self._stack.append((tag, node, tag if is_block else block_tag))
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, and all elements nested inside it."""
        closed_tag = None if self._open[tag] else tag
        while closed_tag != tag:
            closed_tag, node, block_tag = self._stack[-1]
            if node != self._stack[-2][1]:
                self._end_run(closed_tag == block_tag)
            self._stack.pop()
            self._open[closed_tag] -= 1
