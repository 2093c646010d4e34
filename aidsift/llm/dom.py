"""Parse HTML into flattened trees of block elements and text blocks, and extract node features."""

import html
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import regex

from aidsift.llm.text_bytes import positions_in_runs, is_run_start

# Block elements by role. Other elements are inline, unless their name contains a hyphen.
TAGS_BY_ROLE = {
    "text": "",
    "page": "",
    "article": "article",
    "main": "main",
    "aside": "nav aside menu dialog",
    "header": "header hgroup",
    "footer": "footer address",
    "form": "form fieldset legend",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "quote": "blockquote pre figure figcaption",
    "list": "ul ol dl li dt dd",
    "table": "table thead tbody tfoot tr td th caption",
    "box": "div section center details summary",
}
# Word prefixes to match in class, id and role attributes, by hint category.
HINT_PREFIXES = {
    "content": "article|content|entry|post|story|main|body|text|prose",
    "menu": "nav|menu|bread|crumb|pagina|pager|tags|toolbar|topbar|links|skip",
    "frame": "header|masthead|foot|contentinfo|copyright|legal|bottom",
    "sidebar": "side|aside|widget|related|recommend|popular|trending|complementary|rail|teaser",
    "advert": r"ads?\b|adv|adsense|adslot|sponsor|promo|banner|commercial",
    "notice": "cookie|consent|gdpr|notice|alert|modal|popup|disclaimer|paywall",
    "action": "share|sharing|social|newsletter|subscri|signup|login|search|meta|byline|author",
    "comments": "comment|repl[yi]|respond|responses|discuss|disqus|thread|feedback|reaction",
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set(
    "audio button canvas iframe noscript object select svg template video".split()
)
# Elements a start tag implicitly closes when they are innermost. Any block also closes a <p>.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

ROLE_IDS = {role: role_id for role_id, role in enumerate(TAGS_BY_ROLE)}
_ROLE_ID_BY_TAG = {
    tag: ROLE_IDS[role] for role, tags in TAGS_BY_ROLE.items() for tag in tags.split()
}
_HINT_PATTERNS = [
    regex.compile(rf"\b(?:{prefixes})") for prefixes in HINT_PREFIXES.values()
]
_MARKUP = regex.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (script|style|title|textarea)(?=[\s>]).*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
        | [!?/][^>]*+(?:>|\Z) )""",
    regex.DOTALL | regex.IGNORECASE | regex.VERBOSE,
)
_OVERLONG_REFERENCE = regex.compile("&#[0-9]{100,};?")
_ATTRIBUTE = regex.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


@dataclass(frozen=True)
class Nodes:
    """DOM nodes for a batch of pages in document order. ``end`` is a subtree's exclusive end index.

    Each page starts with a root that is its own parent. Only leaves have ``text``.
    """

    parent: np.ndarray
    role: np.ndarray
    hints: np.ndarray
    look: np.ndarray
    link_chars: np.ndarray
    end: np.ndarray
    text: list[str]

    @classmethod
    def parse(cls, pages: Iterable[str | None]) -> "Nodes":
        """Parse HTML pages, recovering from unclosed and unmatched tags much as browsers do."""
        builder = _TreeBuilder()
        for page in pages:
            builder.read(page or "")
        return cls(*np.array(builder.rows, np.int64).reshape(-1, 6).T, builder.texts)

    @property
    def page(self) -> np.ndarray:
        """The page index of each node."""
        return np.cumsum(self.role == ROLE_IDS["page"]) - 1

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(values) + 1)[:-1])

    def features(self) -> np.ndarray:
        """Return a (feature, node) matrix. A node's features depend only on its own page."""
        char_counts = np.array([len(text) for text in self.text], np.int64)
        groups = (
            self._markup(),
            self._density(char_counts),
            self._siblings(char_counts),
            self._place(char_counts),
        )
        return np.array([feature for group in groups for feature in group], np.float32)

    def _markup(self) -> list[np.ndarray]:
        """Compute tag and attribute features for each node (or a text's element) and its ancestors."""
        element = np.where(
            self.role == ROLE_IDS["text"], self.parent, np.arange(len(self.role))
        )
        flags = [
            self.role == role for role in range(ROLE_IDS["article"], len(ROLE_IDS))
        ]
        flags += [self.hints >> bit & 1 for bit in range(len(HINT_PREFIXES))]
        is_boilerplate = (self.hints > 1) | np.isin(
            self.role, [ROLE_IDS["aside"], ROLE_IDS["footer"]]
        )
        role_counts = [
            self.below(self.role == ROLE_IDS[role])
            for role in ("title", "article", "form")
        ]
        node_features = [
            self.role == ROLE_IDS["text"],
            self.role[element],
            self.hints & 1,
            is_boilerplate[element],
        ]
        return [
            *node_features,
            *role_counts,
            *map(self.above, flags),
            self.above(is_boilerplate & (role_counts[0] == 0)),
        ]

    def _density(self, char_counts: np.ndarray) -> list[np.ndarray]:
        """Compute text density, link density and end punctuation features for each subtree."""
        size = self.below(char_counts)
        num_blocks = self.below(char_counts > 0)
        link_density = self.below(self.link_chars) / (size + 1)
        num_punctuated = self.below(
            np.array([text.endswith((".", "!", "?")) for text in self.text])
        )
        text_density = size / (self.end - np.arange(len(size)))
        return [
            size,
            num_blocks,
            text_density,
            link_density,
            link_density[self.parent],
            num_punctuated / np.maximum(num_blocks, 1),
        ]

    def _siblings(self, char_counts: np.ndarray) -> list[np.ndarray]:
        """Compute sibling features. Similar multi-block siblings indicate cards or comments."""
        size = self.below(char_counts)
        parent = self.parent
        group_keys = parent << 32 | self.look
        _, group_idx, group_sizes = np.unique(
            group_keys, return_inverse=True, return_counts=True
        )
        order = np.argsort(parent, kind="stable")
        child_counts = np.bincount(parent)
        position = np.empty(len(parent))
        position[order] = positions_in_runs(child_counts)
        is_card = (
            (group_sizes[group_idx] > 1)
            & (self.below(char_counts > 0) > 1)
            & (self.role != ROLE_IDS["table"])
        )
        size_ratio = size / (size[parent] + 1)
        return [
            child_counts[parent],
            position / child_counts[parent],
            group_sizes[group_idx],
            self.above(is_card),
            size_ratio,
        ]

    def _place(self, char_counts: np.ndarray) -> list[np.ndarray]:
        """Compute depth, position, and proximity to the title and the element with the most prose."""
        num_nodes = len(char_counts)
        page = self.page
        parent = self.parent
        roots = np.flatnonzero(is_run_start(page))
        char_offsets = np.cumsum(char_counts) - char_counts
        size = self.below(char_counts)
        page_size = size[roots][page] + 1
        depth = self.above(np.ones(num_nodes))
        in_container = np.isin(
            self.role[parent],
            [ROLE_IDS[r] for r in ("box", "table", "article", "main")],
        )
        prose_chars = np.maximum(char_counts - self.link_chars, 0)
        content_score = np.bincount(
            np.where(in_container, parent, parent[parent]), prose_chars, num_nodes
        )
        content_score = content_score / (
            np.maximum.reduceat(content_score, roots)[page] + 1
        )
        is_title = (self.role == ROLE_IDS["title"]) & (self.below(prose_chars) > 0)
        titles_seen = np.cumsum(is_title)
        nearby_titles = [
            np.bincount(ancestor[is_title], minlength=num_nodes)
            for ancestor in (parent, parent[parent])
        ]
        return [
            depth,
            (char_offsets - char_offsets[roots][page]) / page_size,
            size / page_size,
            size[parent[parent]] / page_size,
            content_score,
            self.above(np.round(content_score * 100) * (self.role != ROLE_IDS["page"])),
            self.below(content_score > 0.9),
            titles_seen - titles_seen[roots][page],
            self.below(is_title)[roots][page],
            depth - self.above(self.below(is_title) > 0),
            *(
                self.above(counts * (self.role != ROLE_IDS["page"]))
                for counts in nearby_titles
            ),
        ]


class _TreeBuilder:
    """Parses HTML into rows of (parent, role, hints, look, link_chars, end)."""

    def __init__(self) -> None:
        self.rows = []
        self.texts = []
        self._described = {}
        self._looks = {}

    def read(self, page: str) -> None:
        """Parse one page and append its nodes."""
        self._stack, self._open = [("", len(self.rows))], Counter()
        self._pieces, self._link_chars, self._in_link, self._muted = [], 0, False, 0
        self._add(ROLE_IDS["page"])
        leading_text, *parts = _MARKUP.split(page.lstrip("\ufeff"))
        self._text(leading_text)
        for slash, tag, attributes, text in zip(
            *(parts[field::5] for field in range(1, 5))
        ):
            if tag and slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            self._text(text)
        self._flush()
        while self._stack:
            self._pop()

    def _start_tag(self, tag: str, attributes: str) -> None:
        role = _ROLE_ID_BY_TAG.get(tag, ROLE_IDS["box"] if "-" in tag else None)
        if role is not None or tag in ("br", "hr"):
            self._flush()
        if tag in _VOID_TAGS or (
            role is None and tag != "a" and attributes.endswith("/")
        ):
            return
        while role is not None and self._stack[-1][0] in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, "").split(),
        ):
            self._pop()
        self._in_link |= tag == "a"
        is_plain_inline = (
            role is None and "hidden" not in attributes and "none" not in attributes
        )
        hints, signature_id, is_hidden = (
            (0, 0, False) if is_plain_inline else self._describe(tag, attributes)
        )
        if (
            self._muted
            or tag in _HIDDEN_TAGS
            or (is_hidden and tag not in ("html", "body"))
        ):
            self._push(tag, None)
        elif role is not None:
            self._add(role, hints, signature_id)
            self._push(tag, len(self.rows) - 1)

    def _end_tag(self, tag: str) -> None:
        self._in_link &= tag not in ("a", "p", "li", "td")
        if not self._muted and (tag in _ROLE_ID_BY_TAG or "-" in tag):
            self._flush()
        while self._open[tag] and self._pop() != tag:
            pass

    def _describe(self, tag: str, attributes: str) -> tuple[int, int, bool]:
        """Return an element's hint bitmask, (tag, first class) signature id, and hidden flag."""
        if (tag, attributes) not in self._described:
            attrs = {
                k.lower(): v.strip("\"'") for k, v in _ATTRIBUTE.findall(attributes)
            }
            hint_text = " ".join(
                attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
            )
            words = " ".join(regex.findall("[A-Z]?[a-z]+|[A-Z]+", hint_text)).lower()
            signature = (tag, *attrs.get("class", "").split()[:1])
            self._described[tag, attributes] = (
                sum(
                    1 << bit
                    for bit, pattern in enumerate(_HINT_PATTERNS)
                    if pattern.search(words)
                ),
                self._looks.setdefault(signature, len(self._looks) + 1),
                "hidden" in attrs
                or "display:none" in attrs.get("style", "").replace(" ", ""),
            )
        return self._described[tag, attributes]

    def _text(self, text: str) -> None:
        if text and not self._muted:
            if "&" in text:
                text = html.unescape(
                    _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
                )
            self._pieces.append(text)
            self._link_chars += self._in_link * len(text.strip())

    def _flush(self) -> None:
        if self._pieces and not self._muted:
            if text := " ".join("".join(self._pieces).split()):
                self._add(
                    ROLE_IDS["text"],
                    link_chars=min(self._link_chars, len(text)),
                    text=text,
                )
            self._pieces, self._link_chars = [], 0

    def _add(self, role: int, hints=0, signature_id=0, link_chars=0, text="") -> None:
        self.rows.append(
            [
                self._stack[-1][1],
                role,
                hints,
                signature_id,
                link_chars,
                len(self.rows) + 1,
            ]
        )
        self.texts.append(text)

    def _push(self, tag: str, node: int | None) -> None:
        self._stack.append((tag, node))
        self._open[tag] += 1
        self._muted += node is None

    def _pop(self) -> str:
        tag, node = self._stack[-1]
        if node is None:
            self._muted -= 1
        else:
            self._flush()
            self.rows[node][-1] = len(self.rows)
        self._stack.pop()
        self._open[tag] -= 1
        return tag
