"""Synthetic training pages with known main text.

Crawled pages are unlabelled, and those with explicit article markup cover only simple layouts. The
extractor is therefore also trained on random layouts of an article and common boilerplate, marked
up with semantic tags, descriptive class names or neither. Features do not depend on which letters
a text contains, so the letters can encode the label without leakage.
"""

import random

from answerpace.llm.dom import HINT_WORDS

MAIN_LETTER, _OTHER_LETTER = "m", "o"

# Semantic HTML tag for each page section role that has one.
_TAG_BY_ROLE = {
    "content": "article",
    "menu": "nav",
    "masthead": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}


def _element(tag: str, *content: str, name: str = "") -> str:
    attributes = f' class="{name}"' if name else ""
    return f"<{tag}{attributes}>{''.join(content)}</{tag}>"


class _SyntheticPageGenerator:
    def __init__(self, seed: int):
        self.draw = random.Random(seed)
        self.uses_elements = self.draw.choice([0, 0, 0.6, 1])
        self.uses_names = self.draw.choice([0, 0.8, 1, 1])
        self.paragraph_words = self.draw.choice([8, 25, 40, 60, 120])

    def chance(self, probability: float) -> bool:
        return self.draw.random() < probability

    def maybe(self, probability: float, *content: str) -> str:
        return "".join(content) if self.chance(probability) else ""

    def several(self, min_count: int, max_count: int) -> range:
        return range(self.draw.randint(min_count, max_count))

    def words(
        self, median_words: float, letter: str = _OTHER_LETTER, spread: float = 0.5
    ) -> str:
        count = round(median_words * self.draw.lognormvariate(0, spread))
        return "x" + (letter * 5 + " ") * max(count, 1)

    def name(self, role: str) -> str:
        return self.draw.choice(HINT_WORDS[role].split())

    def part(self, role: str, *content: str, marked: bool = False) -> str:
        """Wrap a section in the page's markup style; ``marked`` forces a semantic tag or class."""
        tag = (
            _TAG_BY_ROLE.get(role, "div") if self.chance(self.uses_elements) else "div"
        )
        use_class = self.chance(self.uses_names * (1 if tag == "div" else 0.3))
        class_name = self.name(role) if use_class or marked and tag == "div" else ""
        return _element(
            tag, *content, name=class_name and self.maybe(0.1, "post-") + class_name
        )

    def links(self, median_words: int) -> str:
        links = [_element("a", self.words(median_words)) for _ in self.several(2, 8)]
        if self.chance(0.3):
            return " | ".join(links)
        outer_tag, inner_tag = self.draw.choice(
            [("ul", "li"), ("ul", "li"), ("div", "div"), ("div", "p")]
        )
        return _element(outer_tag, *(_element(inner_tag, link) for link in links))

    def remark(self, median_words: int) -> str:
        text = self.words(median_words) + self.maybe(0.3, _element("a", self.words(2)))
        return _element("p", text) if self.chance(0.6) else text

    def heading(self) -> str:
        return self.maybe(0.6, _element("h3", self.words(2)))

    def comments(self, marked: bool = False) -> str:
        tag = self.draw.choice(["div", "div", "li", "article"])
        class_name = self.name("comments")
        class_name = self.maybe(self.uses_names * 0.7, class_name)
        has_author = self.chance(0.7)
        body_class = self.maybe(self.uses_names * 0.4, "content")
        median_words = self.draw.choice([12, 30, 70])
        entries = []
        for _ in self.several(1, 7):
            text = _element("p", self.words(median_words))
            author = (
                _element("div", _element(self.draw.choice("ab"), self.words(2)))
                * has_author
            )
            text = _element("div", text, name=body_class) if body_class else text
            entries.append(_element(tag, author, text, name=class_name))
        thread = _element("ol", *entries) if tag == "li" else "".join(entries)
        content = self.heading(), thread, self.maybe(0.3, self.form())
        return self.part("comments", *content, marked=marked)

    def form(self) -> str:
        controls = (
            _element("label", self.words(2)),
            "<input>",
            _element("button", self.words(1)),
        )
        form = _element("form", self.maybe(0.5, self.remark(15)), *controls)
        return self.part("form", self.heading(), form) if self.chance(0.4) else form

    def insert(self, marked: bool = False) -> str:
        """Generate a small boilerplate block that can appear anywhere on the page."""
        block_types = [
            "advert",
            "advert",
            "notice",
            "social",
            "sidebar",
            "form",
            "hidden",
        ]
        match self.draw.choice(block_types):
            case "form":
                return self.form()
            case "hidden":
                return f"<div hidden>{self.remark(25)}</div>"
            case "social":
                return self.part("social", self.links(1), marked=marked)
            case "sidebar" if self.chance(0.6):
                return self.part("sidebar", self.heading(), self.links(5))
            case role if self.chance(0.15):
                return _element("p", self.words(15), name=self.name(role))
            case role:
                button = self.maybe(0.3, _element("button", self.words(1)))
                text = self.remark(self.draw.choice([8, 25]))
                return self.part(role, text, button, marked=marked)

    def sidebar(self) -> str:
        widgets = [
            self.heading() + (self.links(4) if self.chance(0.65) else self.remark(35))
            for _ in self.several(1, 3)
        ]
        return self.part(
            "sidebar", *(_element("div", w) if self.chance(0.5) else w for w in widgets)
        )

    def prose(self, median_words: float) -> str:
        text = self.words(median_words, MAIN_LETTER, spread=1)
        if self.chance(0.2):
            text += _element(self.draw.choice("aab"), self.words(2, MAIN_LETTER))
        if self.chance(0.02):
            inline_templates = [
                "<span hidden>{}</span>",
                '<span class="ad">{}</span>',
                "<button>{}</button>",
            ]
            text += self.draw.choice(inline_templates).format(
                self.words(4)
            ) + self.words(9, MAIN_LETTER)
        return text

    def passage(self, paragraph_template: str) -> str:
        def generate_elements(tag: str, median_words: int) -> list[str]:
            return [_element(tag, self.prose(median_words)) for _ in self.several(1, 4)]

        match self.draw.randrange(24):
            case 0 | 1:
                return _element("h2", self.prose(4))
            case 2:
                return _element("ul", *generate_elements("li", 7))
            case 3:
                return _element(
                    "table",
                    *(_element("tr", *generate_elements("td", 2)) for _ in range(2)),
                )
            case 4:
                quote_content = (
                    generate_elements("p", 20) if self.chance(0.5) else [self.prose(20)]
                )
                return _element("blockquote", *quote_content)
            case 5:
                return _element(
                    "section",
                    _element("h2", self.prose(4)),
                    *generate_elements("p", 40),
                )
            case 6 | 7:
                return self.insert(marked=True)
            case _:
                return paragraph_template.format(self.prose(self.paragraph_words))

    def story(self) -> str:
        paragraph_template = self.draw.choice(
            [*["<p>{}</p>"] * 8, "<div>{}</div>", "{}<br>"]
        )
        blocks = [
            self.passage(paragraph_template)
            for _ in range(self.draw.choice([0, 1, 3, 6, 10, 25]))
        ]
        body = paragraph_template.format(self.prose(self.paragraph_words)) + "".join(
            blocks
        )
        if self.chance(0.35):
            body = _element(
                "div", body, name=self.maybe(self.uses_names, self.name("content"))
            )
        title = self.maybe(
            0.85, _element(self.draw.choice(["h1"] * 5 + ["h2"]), self.prose(7))
        )
        header = title + self.maybe(
            0.2, self.part("byline", self.remark(4), marked=True)
        )
        if self.chance(0.2):
            header = self.part("masthead", header)
        footer = self.maybe(0.15, self.part("footer", self.remark(8), marked=True))
        footer += self.maybe(0.15, self.comments(marked=True))
        if self.chance(0.1):
            return header + self.part("content", body, footer)
        return (
            header + body + footer
            if self.chance(0.08)
            else self.part("content", header, body, footer)
        )

    def page(self) -> str:
        if self.chance(0.06):
            return self.story()
        menu = self.part("menu", self.links(1))
        footer = self.part("footer", self.maybe(0.4, self.links(1)), self.remark(12))
        if self.chance(0.04):
            return menu + self.insert(marked=True) + _element("footer", self.remark(12))
        brand = self.draw.choice(
            [_element("h1", self.words(2)), self.remark(5), self.links(1)]
        )
        mastheads = (
            self.part("masthead", brand, menu),
            self.part("masthead", brand) + menu,
        )
        header = self.draw.choice([*mastheads, menu, menu, ""])
        body = (
            self.maybe(0.3, self.insert())
            + self.story()
            + self.maybe(0.2, self.insert())
        )
        columns = [body + self.maybe(0.4, self.comments())]
        if self.chance(0.5):
            columns = [
                _element("main" if self.chance(self.uses_elements) else "div", *columns)
            ]
        if self.chance(0.55):
            columns.insert(self.draw.randrange(2), self.sidebar())
        if self.chance(0.08):
            columns = [
                _element("table", _element("tr", *(_element("td", c) for c in columns)))
            ]
        elif self.chance(0.4):
            class_name = self.maybe(
                self.uses_names, self.draw.choice(["", "content", "content-sidebar"])
            )
            columns = [_element("div", *columns, name=class_name)]
        page = self.maybe(0.3, self.insert()) + header + "".join(columns)
        page += self.maybe(0.2, self.insert()) + self.maybe(0.9, footer)
        if self.chance(0.3):
            return _element(self.draw.choice(["div"] * 5 + ["form"]), page)
        return page


def compose_page(seed: int) -> str:
    """Generate a page whose main text, and no other text, is written with :data:`MAIN_LETTER`."""
    return _SyntheticPageGenerator(seed).page()
