"""Generate synthetic HTML pages with known main text, for training an extractor without labelled data.

Words are random letters. Pages vary in the features an extractor relies on: semantic tags, descriptive or
opaque class names, table layouts, long comments next to short articles, and adverts embedded in articles.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from random import Random

from mirrorline.llm.html_nodes import HINT_GROUPS

_SEMANTIC_TAGS = {
    "menu": "nav",
    "masthead": "header",
    "colophon": "footer",
    "sidebar": "aside",
    "signup": "form",
}
_WRAPPER_NAMES = [
    "",
    "",
    "",
    "row",
    "container",
    "page",
    "content",
    "main",
    "site-body",
    "has-sidebar",
    "side-layout",
]


class _PageGenerator:
    """Generator for one random page. Article text blocks are recorded in ``main_text`` as they are generated."""

    def __init__(self, rng: Random, vocabulary: list[str]) -> None:
        self._random, self._vocabulary = rng, vocabulary
        self._tag_rate, self._name_rate = rng.choice(
            [(1, 1), (1, 1), (0, 1), (0, 1), (0.5, 0.8), (0.7, 0), (0, 0)]
        )
        self.main_text: list[str] = []

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _maybe(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(builder() for builder in builders if self._chance(probability))

    def _some(
        self,
        min_count: int,
        max_count: int,
        builder: Callable[[], str],
        separator: str = "",
    ) -> str:
        return separator.join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _words(self, min_words: int, max_words: int) -> str:
        n_words = round(min_words * (max_words / min_words) ** self._random.random())
        return " ".join(self._random.choices(self._vocabulary, k=n_words))

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _links(self, max_words: int = 2) -> str:
        if self._chance(0.35):
            return self._some(
                2, 7, lambda: self._link(max_words), self._random.choice([" ", " | "])
            )
        return (
            f"<ul>{self._some(1, 6, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"
        )

    def _title(self) -> str:
        return f"<h3>{self._words(1, 4)}</h3>"

    def _blurb(self, max_words: int = 50) -> str:
        return self._random.choice(["{}", "<p>{}</p>", "<div>{}</div>"]).format(
            self._words(3, max_words)
        )

    def _part(self, role: str, inner_html: str, always_named: bool = False) -> str:
        """Wrap ``inner_html`` in an element that may indicate its role through a semantic tag or class name."""
        use_semantic_tag = role in _SEMANTIC_TAGS and self._chance(self._tag_rate)
        tag = (
            _SEMANTIC_TAGS[role]
            if use_semantic_tag
            else self._random.choice(["div", "div", "section"])
        )
        use_class_hint = (
            self._chance(0.3)
            if use_semantic_tag
            else always_named or self._chance(self._name_rate)
        )
        css_class = self._random.choice(
            ["{}", "{}", "site-{}", "post-{}", "{}-text"]
        ).format(HINT_GROUPS[role].split()[0])
        tag = (
            "p"
            if use_class_hint and "<" not in inner_html and self._chance(0.25)
            else tag
        )
        return f'<{tag} class="{css_class if use_class_hint else "c1"}">{inner_html}</{tag}>'

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _masthead(self) -> str:
        tag = self._random.choice(["h1", "div", "div"])
        title = self._link() if self._chance(0.5) else self._words(1, 3)
        return self._part(
            "masthead",
            f"<{tag}>{title}</{tag}>"
            + self._maybe(0.5, lambda: self._blurb(15), self._menu),
        )

    def _notice(self) -> str:
        return self._part("notice", self._blurb() + self._maybe(0.5, self._link))

    def _advert(self) -> str:
        return self._part(
            "advert",
            self._blurb(70) + self._maybe(0.3, self._link),
            always_named=self._chance(0.7),
        )

    def _sidebar(self) -> str:
        def build_widget() -> str:
            return self._maybe(0.7, self._title) + (
                self._links(8) if self._chance(0.6) else self._blurb(90)
            )

        return self._part("sidebar", self._some(1, 3, build_widget))

    def _related(self) -> str:
        def build_teaser() -> str:
            tag = "article" if self._chance(0.3 * self._tag_rate) else "div"
            return f"<{tag}><h3>{self._link(8)}</h3>{self._blurb(25)}</{tag}>"

        items_html = (
            self._links(9) if self._chance(0.7) else self._some(2, 4, build_teaser)
        )
        return self._part("links", self._maybe(0.6, self._title) + items_html)

    def _signup(self) -> str:
        inner_html = (
            self._maybe(0.6, self._title, self._blurb)
            + f"<label>{self._words(1, 6)}</label><input>"
        )
        return self._part("signup", inner_html, always_named=True)

    def _comments(self) -> str:
        tag = self._random.choice(
            ["div", "div", "li", "article" if self._tag_rate else "div"]
        )
        comment_class, body_class = (
            ("comment", "text") if self._chance(0.7 * self._name_rate) else ("c2", "c3")
        )
        has_author = not self._name_rate or self._chance(0.7)

        def build_comment() -> str:
            body = self._some(1, 2, lambda: f"<p>{self._words(4, 120)}</p>")
            body = (
                f'<div class="{body_class}">{body}</div>' if self._chance(0.4) else body
            )
            author = f"<div><b>{self._words(1, 3)}</b></div>" if has_author else ""
            return f'<{tag} class="{comment_class}">{author}{body}{self._maybe(0.4, self._link)}</{tag}>'

        thread = self._some(1, 6, build_comment)
        if comment_class == "comment" and self._chance(0.15):
            return thread
        return self._part(
            "comments",
            self._maybe(0.7, self._title) + thread + self._maybe(0.3, self._signup),
        )

    def _colophon(self) -> str:
        line = self._random.choice(["{}", "<p>{}</p>"]).format(
            "&copy; " * self._chance(0.6) + self._words(2, 50)
        )
        return self._part("colophon", self._maybe(0.4, self._links, self._blurb) + line)

    def _main(self, min_words: int, max_words: int) -> str:
        """Generate an article text block, sometimes with emphasis or a link, and record it in ``main_text``."""
        text = self._words(min_words, max_words)
        phrase = self._words(1, 4) if self._chance(0.3) else ""
        self.main_text.append(f"{text} {phrase}".strip())
        return self._random.choice(
            ["{} <a>{}</a>", "{} <a>{}</a>", "{} <em>{}</em>", "<b>{} {}"]
        ).format(text, phrase)

    def _inset(self) -> str:
        role = self._random.choice(
            [
                "advert",
                "advert",
                "links",
                "signup",
                "sidebar",
                "notice",
                "hidden",
                "menu",
            ]
        )
        return self._part(
            role,
            self._links() if role in ("links", "menu") else self._blurb(),
            always_named=True,
        )

    def _body(self) -> str:
        paragraph_template = self._random.choice(
            ["<p>{}</p>"] * 6 + ["<p>{}", "<div>{}</div>", "{}<br><br>"]
        )
        min_words, max_words = self._random.choice(
            [(1, 12), (1, 150), (1, 150), (10, 100), (25, 200)]
        )

        def build_row() -> str:
            return (
                f"<tr>{self._some(2, 3, lambda: f'<td>{self._main(1, 6)}</td>')}</tr>"
            )

        builder_weights = {
            lambda: paragraph_template.format(self._main(min_words, max_words)): 30,
            lambda: f"<h2>{self._main(1, 8)}</h2>": 3,
            lambda: f"<ul>{self._some(2, 4, lambda: f'<li>{self._main(2, 25)}</li>')}</ul>": 2,
            lambda: f"<blockquote><p>{self._main(4, 50)}</p></blockquote>": 1,
            lambda: f"<pre>{self._main(3, 40)}</pre>": 1,
            lambda: f"<figure><img><figcaption>{self._main(2, 15)}</figcaption></figure>": 1,
            lambda: f"<table>{self._some(1, 3, build_row)}</table>": 1,
            self._inset: 4,
        }
        first_block = paragraph_template.format(self._main(min_words, max_words))
        n_extra = self._random.choice([0, 0, 1, 2, 3, 5, 8, 12, 30])
        return first_block + "".join(
            builder()
            for builder in self._random.choices(
                list(builder_weights), list(builder_weights.values()), k=n_extra
            )
        )

    def _headline(self) -> str:
        headline = f"<h1>{self._main(1, 14)}</h1>"
        headline += self._maybe(
            0.25, lambda: self._part("byline", self._words(2, 8), always_named=True)
        )
        return self._part("masthead", headline) if self._chance(0.2) else headline

    def _article(self) -> str:
        headline_position = self._random.choices(
            ["before", "inside", "nowhere"], [1, 8, 1]
        )[0]
        prefix = (
            f"<h1>{self._main(2, 14)}</h1>" if headline_position == "before" else ""
        )
        css_class = "post-content" if self._chance(0.7 * self._name_rate) else "c4"
        inner_html = self._headline() if headline_position == "inside" else ""
        wrap_body = self._chance(0.35)
        inner_html += (
            self._some(1, 3, lambda: f'<div class="{css_class}">{self._body()}</div>')
            if wrap_body
            else self._body()
        )
        if self._name_rate == 1:
            inner_html += self._maybe(
                0.15, self._colophon, self._related, self._comments
            )
        tag = (
            self._random.choice(["article", "article", "main"])
            if self._chance(self._tag_rate)
            else "div"
        )
        return f'{prefix}<{tag} class="{css_class if tag == "div" or self._chance(0.3) else ""}">{inner_html}</{tag}>'

    def _wrap(self, inner_html: str) -> str:
        while self._chance(0.35):
            inner_html = f'<div class="{self._random.choice(_WRAPPER_NAMES) if self._name_rate else ""}">{inner_html}</div>'
        return inner_html

    def html(self) -> str:
        """Generate the full page. Occasionally this is just the article, without the surrounding site layout."""
        if self._chance(0.1):
            return (
                self._maybe(0.3, self._headline) + self._body()
                if self._chance(0.7)
                else self._article()
            )
        header = self._maybe(
            0.5, self._notice, self._masthead, self._menu, self._advert
        )
        main_column = self._maybe(0.2, self._menu, self._advert) + self._maybe(
            0.97, self._article
        )
        main_column += self._maybe(0.2, self._advert, self._related) + self._maybe(
            0.4, self._comments
        )
        main_column = (
            f"<main>{main_column}</main>"
            if self._chance(0.3 * self._tag_rate)
            else self._wrap(main_column)
        )
        columns = [
            self._maybe(0.2, self._sidebar),
            main_column,
            self._maybe(0.4, self._sidebar),
        ]
        content = (
            f"<table><tr><td>{'<td>'.join(columns)}</table>"
            if self._chance(0.1)
            else self._wrap("".join(columns))
        )
        footer = self._maybe(0.15, self._signup, self._notice) + self._maybe(
            0.9, self._colophon
        )
        body = self._wrap(header + content + footer)
        return f"<form>{body}</form>" if self._chance(0.03) else body


def generate_synthetic_pages(n_pages: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield ``(html, main_text)`` pairs for ``n_pages`` pages with random layouts."""
    rng = Random(seed)
    plain_words = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(5000)
    ]
    punctuated_words = [
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in plain_words
    ]
    for _ in range(n_pages):
        generator = _PageGenerator(
            rng, plain_words if rng.random() < 0.15 else punctuated_words
        )
        yield generator.html(), "\n\n".join(generator.main_text)
