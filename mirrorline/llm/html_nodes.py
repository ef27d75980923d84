"""Parse the block structure of web pages into flat node arrays and compute per-node features.

Nodes are a page's block elements, with the text runs between block tags as leaves. They are indexed in
document order, so a subtree is a contiguous range and can be aggregated with prefix sums.
"""

from __future__ import annotations

import html
from collections import Counter
from collections.abc import Iterable

import numpy as np
import regex

# Block-level tags, grouped by their typical role.
TAG_GROUPS = {
    "paragraph": "p",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl",
    "item": "li dt dd",
    "quotation": "blockquote pre",
    "table": "table thead tbody tfoot tr",
    "cell": "td th caption",
    "figure": "figure figcaption",
    "article": "article",
    "main": "main",
    "box": "div section center details summary hgroup",
    "nav": "nav menu",
    "header": "header",
    "footer": "footer address",
    "aside": "aside dialog",
    "form": "form fieldset legend search",
}
# Keywords in class, id, role and label attributes, grouped by the page section they indicate.
HINT_GROUPS = {
    "content": "article content entry main post story text body prose blog",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toc toolbar skip",
    "masthead": "header masthead topbar logo brand",
    "colophon": "footer foot contentinfo copyright colophon legal imprint",
    "sidebar": "sidebar side aside widget widgets rail complementary",
    "notice": "cookie cookies consent gdpr notice alert banner modal popup overlay dialog disclaimer paywall",
    "advert": "ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo promotion",
    "comments": "comment comments commentlist reply replies respond responses discussion disqus feedback reviews",
    "links": "related share sharing social recommended popular trending tags teaser more",
    "signup": "form newsletter subscribe signup login search",
    "byline": "byline meta author date",
    "hidden": "hidden",
}
NODE_FLAGS = {name: 1 << bit for bit, name in enumerate([*TAG_GROUPS, *HINT_GROUPS])}

_TAG_FLAGS = {
    tag: NODE_FLAGS[group] for group, tags in TAG_GROUPS.items() for tag in tags.split()
}
_HINT_FLAGS = {
    word: NODE_FLAGS[group]
    for group, words in HINT_GROUPS.items()
    for word in words.split()
}
# Hints that also match inside a compound word, such as "cookiebar" or "topnav".
_COMPOUND_HINT_PATTERN = regex.compile(
    "comment(?!ar)|sidebar|footer|cookie|advert|sponsor|newsletter|banner|menu|nav$"
)
_TAG_MASK = sum(NODE_FLAGS[group] for group in TAG_GROUPS)
_CONTENT_MASK = NODE_FLAGS["article"] | NODE_FLAGS["main"] | NODE_FLAGS["content"]
_BOILERPLATE_MASK = (
    sum(
        NODE_FLAGS[name]
        for name in ["nav", "header", "footer", "aside", "form", *HINT_GROUPS]
    )
    & ~_CONTENT_MASK
)

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Matches a comment, a declaration or an element with no page text; otherwise captures the parts of a single tag.
_MARKUP_PATTERN = regex.compile(
    r"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*+>?
    | (?| (script|style|title|textarea) (?=[\s>])[^>]*+(?<!/)> .*? (?:</\1\s*+>|\Z)
        | (noscript|template|iframe|svg|select|button|object|video|audio|canvas) [\s>] (?:(?!<\1[\s>]).)*? </\1\s*+> )
    | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>? )""",
    regex.DOTALL | regex.IGNORECASE | regex.VERBOSE,
)
_ATTRIBUTE_PATTERN = regex.compile(
    r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_ATTRIBUTE_WORD_PATTERN = regex.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = regex.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", regex.IGNORECASE
)
_NUMERIC_CHAR_REF_PATTERN = regex.compile(r"&#0*+([0-9]{1,8})[0-9]*+|&#0++")


def _parse_hint_flags(attributes: str) -> int:
    flags = 0
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop", "aria-label"):
            for word in map(str.lower, _ATTRIBUTE_WORD_PATTERN.findall(value)):
                match = _COMPOUND_HINT_PATTERN.search(word)
                flags |= _HINT_FLAGS.get(match[0] if match else word, 0)
        elif (
            name == "hidden"
            or (name == "aria-hidden" and "true" in value)
            or _HIDDEN_STYLE_PATTERN.search(value)
        ):
            flags |= NODE_FLAGS["hidden"]
    return flags


def _unescape_html(text: str) -> str:
    # Truncate numeric references: Python rejects integers with thousands of digits, and eight already exceed Unicode.
    return (
        html.unescape(
            _NUMERIC_CHAR_REF_PATTERN.sub(lambda match: f"&#{match[1] or 0}", text)
        )
        if "&" in text
        else text
    )


class HtmlNodes:
    """Parsed nodes for a batch of pages. Each page has a root node, which is its own parent."""

    def __init__(self, pages: Iterable[str]) -> None:
        self.texts: list[str] = []
        self._rows: list[list[int]] = []
        roots = [self._read(page) for page in pages]
        columns = np.array(self._rows, np.int64).reshape(-1, 6).T.copy()
        (
            self.parents,
            self.ends,
            self._depths,
            self._marks,
            self._link_chars,
            self._inline_tags,
        ) = columns
        self.roots = np.array(roots, np.int64)
        self.pages = np.repeat(
            np.arange(len(roots)), self.ends[self.roots] - self.roots
        )

    def _add(
        self,
        parent: int,
        depth: int,
        flags: int,
        text: str = "",
        link_chars: int = 0,
        n_tags: int = 0,
    ) -> int:
        self.texts.append(text)
        self._rows.append([parent, len(self.texts), depth, flags, link_chars, n_tags])
        return len(self.texts) - 1

    def _read(self, page: str) -> int:
        """Parse a page and return its root index. Like a browser, ignore unmatched end tags and infer missing ones."""
        root = self._add(len(self.texts), 0, 0)
        stack, open_counts = [("", root)], Counter()
        text_parts, link_chars, n_tags, link_depth, after_break, hidden_depth = (
            [],
            0,
            0,
            0,
            False,
            0,
        )

        def close_element() -> str:
            nonlocal link_depth
            tag, node = stack.pop()
            link_depth = link_depth if link_depth <= len(stack) else 0
            open_counts[tag] -= 1
            self._rows[node][1] = len(self.texts)
            return tag

        # Append a sentinel <hr> to flush the final text run.
        tokens = [*_MARKUP_PATTERN.split(page), None, "", "hr", ""]
        for text, closing, tag, attributes in zip(
            tokens[::5], tokens[2::5], tokens[3::5], tokens[4::5]
        ):
            if text and not hidden_depth:
                text_parts.append(_unescape_html(text))
                link_chars += len(text) if link_depth else 0
                after_break = after_break and text.isspace()
            tag = tag.lower() if tag else ""
            if (
                tag not in _TAG_FLAGS
                and tag != "hr"
                and not (tag == "br" and after_break)
            ):
                n_tags += 1
                if tag == "a":
                    link_depth = 0 if closing else len(stack)
                elif tag == "br":
                    text_parts.append(" ")
                    after_break = True
                elif tag == "span" and (
                    hidden_depth
                    or (
                        attributes
                        and _parse_hint_flags(attributes) & NODE_FLAGS["hidden"]
                    )
                ):
                    hidden_depth = (
                        max(hidden_depth - 1, 0) if closing else hidden_depth + 1
                    )
                continue

            if text_parts and (block := " ".join("".join(text_parts).split())):
                self._add(
                    stack[-1][1],
                    len(stack),
                    self._rows[stack[-1][1]][3],
                    block,
                    link_chars,
                    n_tags,
                )
            text_parts, link_chars, n_tags, after_break, hidden_depth = (
                [],
                0,
                0,
                False,
                0,
            )
            if closing:
                while open_counts[tag] and close_element() != tag:
                    pass
            elif tag in _TAG_FLAGS:
                while stack[-1][0] == "p" or stack[-1][0] in _IMPLIED_END_TAGS.get(
                    tag, ()
                ):
                    close_element()
                flags = _TAG_FLAGS[tag] | (
                    _parse_hint_flags(attributes) if attributes else 0
                )
                stack.append((tag, self._add(stack[-1][1], len(stack), flags)))
                open_counts[tag] += 1
        while stack:
            close_element()
        return root

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = np.append(0, np.cumsum(values, dtype=np.int64))
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, is_flagged: np.ndarray) -> np.ndarray:
        """Count the flagged nodes on the path from the root to each node, inclusive."""
        return np.cumsum(
            is_flagged
            - np.bincount(self.ends[is_flagged], minlength=len(is_flagged) + 1)[:-1]
        )

    def features(self) -> np.ndarray:
        """Return the feature matrix, with shape ``(n_features, n_nodes)``."""
        lengths = np.fromiter(map(len, self.texts), np.int64)
        link_chars = np.minimum(self._link_chars, lengths)
        columns = [
            *self._markup_features(lengths, link_chars),
            *self._density_features(lengths, link_chars),
        ]
        return np.array(columns, np.float32)

    def _marked(self, mask: int) -> np.ndarray:
        return self._marks & mask != 0

    def _markup_features(
        self, lengths: np.ndarray, link_chars: np.ndarray
    ) -> Iterable[np.ndarray]:
        """Yield tag and hint features of each node, its ancestors and descendants, and its position relative to the main prose."""
        root = self.roots[self.pages]
        node_ids = np.arange(len(lengths))
        is_text = lengths > 0
        for mask in (*NODE_FLAGS.values(), _CONTENT_MASK, _BOILERPLATE_MASK):
            yield from (self._marked(mask), self.above(self._marked(mask) & ~is_text))
        is_headline = self._marked(NODE_FLAGS["headline"]) & is_text
        n_headlines = self.below(is_headline)
        n_blocks = self.below(is_text)
        yield from (
            is_text,
            n_headlines,
            n_headlines[self.parents],
            n_headlines[self.parents[self.parents]],
            n_headlines[root],
        )
        yield np.cumsum(is_headline) - np.cumsum(is_headline)[root]

        # A wrapper flagged as boilerplate, such as a "has-sidebar" div or a page-wide form, can still contain the article.
        is_wrapper = (self.below(self._marked(NODE_FLAGS["main"])) > 0) | (
            (n_headlines > 0) & (n_blocks > n_headlines)
        )
        is_wrapper &= ~self._marked(NODE_FLAGS["header"] | NODE_FLAGS["masthead"]) | (
            self.below(self._marked(_CONTENT_MASK)) > 0
        )
        is_boilerplate = (
            self.above(self._marked(_BOILERPLATE_MASK) & ~is_text & ~is_wrapper) > 0
        )
        own_prose_chars = (lengths - link_chars) * ~is_boilerplate
        prose_chars = self.below(own_prose_chars)
        n_content = self.below(self._marked(_CONTENT_MASK) & ~is_boilerplate)
        prose_share = prose_chars / (prose_chars[root] + 1)
        yield from (
            is_boilerplate,
            is_wrapper,
            n_content,
            n_content[root],
            self.above(self._marked(_CONTENT_MASK) & ~is_boilerplate),
        )
        yield from (
            prose_chars,
            prose_chars[root],
            prose_chars / (self.below(lengths) + 1),
            prose_share,
            prose_share[self.parents],
        )

        # The core is the element with the most prose in its direct child paragraphs.
        container = np.where(
            n_blocks[self.parents] == 1, self.parents[self.parents], self.parents
        )
        container_chars = np.bincount(container, own_prose_chars, len(lengths))
        core = np.lexsort((-container_chars, self.pages))[root]
        yield from (
            container_chars / (container_chars[core] + 1),
            container_chars[self.parents] / (container_chars[core] + 1),
            np.sign(node_ids - core),
        )
        yield from (
            (core <= node_ids) & (node_ids < self.ends[core]),
            (node_ids <= core) & (core < self.ends),
        )
        yield from (
            self._depths - self._depths[core],
            self.parents == self.parents[core],
            n_headlines[core],
        )

    def _density_features(
        self, lengths: np.ndarray, link_chars: np.ndarray
    ) -> Iterable[np.ndarray]:
        """Yield text length and density features for each node's subtree, parent and siblings."""
        root = self.roots[self.pages]
        node_ids = np.arange(len(lengths))
        parents = self.parents
        n_chars = self.below(lengths)
        n_blocks = self.below(lengths > 0)
        n_punctuation = np.fromiter(
            (text.count(".") + text.count(",") for text in self.texts), np.int64
        )
        link_density = self.below(link_chars) / np.maximum(n_chars, 1)
        chars_per_block = n_chars / np.maximum(n_blocks, 1)
        yield from (
            n_chars,
            n_blocks,
            chars_per_block,
            link_density,
            n_chars / self.below(self._inline_tags + 1),
        )
        yield from (
            self.below(n_punctuation) / (n_chars + 1),
            self.below(["©" in text for text in self.texts]),
        )
        yield from (
            self._depths,
            n_chars / (n_chars[root] + 1),
            (node_ids - root) / (self.ends[root] - root),
        )
        yield from (
            link_density[parents],
            chars_per_block[parents],
            n_blocks[parents],
            n_chars / (n_chars[parents] + 1),
        )
        yield self.ends[root] - self.ends

        n_siblings = np.bincount(parents)[parents]
        _, group_ids, group_sizes = np.unique(
            parents << 20 | self._marks & _TAG_MASK,
            return_inverse=True,
            return_counts=True,
        )
        yield from (
            n_siblings,
            group_sizes[group_ids] / n_siblings,
            n_chars * n_siblings / (n_chars[parents] + 1),
        )
        left_siblings = np.flatnonzero(self.ends < self.ends[parents])
        for feature in (n_chars, link_density, self._marked(_CONTENT_MASK)):
            for nodes, siblings in (
                (left_siblings, self.ends[left_siblings]),
                (self.ends[left_siblings], left_siblings),
            ):
                sibling_feature = np.full(len(lengths), -1.0)
                sibling_feature[nodes] = feature[siblings]
                yield sibling_feature
