"""Synthetic pages with known main text, for training the extractor without labelled data.

The pages mix common markup styles: semantic tags, descriptive class names, opaque class names and
table layouts. Articles vary in length and are surrounded by boilerplate such as menus, adverts,
notices, sidebars, forms and reader comments.
"""

import random
import string
from collections.abc import Iterator

# Maps each page part to its semantic tag and commonly used class names.
_PAGE_PARTS = {
    "wrapper": ("div", "wrapper container page row site-content layout has-sidebar"),
    "main": ("main", "main content main-content primary col"),
    "article": ("article", "article post entry story content blog-post"),
    "body": ("div", "entry-content article-body post-text prose section"),
    "heading": ("header", "entry-header post-title headline"),
    "header": ("header", "header site-header masthead top"),
    "menu": ("nav", "nav menu navbar breadcrumbs main-menu pagination tags"),
    "footer": ("footer", "footer site-footer copyright bottom legal"),
    "sidebar": ("aside", "sidebar widget related-posts recommended rail side-content"),
    "advert": ("div", "ad ads advert sponsored promo banner ad-slot"),
    "notice": ("div", "cookie-banner consent notice alert modal disclaimer"),
    "action": ("div", "share social newsletter subscribe post-meta byline"),
    "comments": ("section", "comments comment-list discussion responses replies"),
    "comment": ("article", "comment comment-body reply item"),
    "card": ("article", "card teaser item post"),
}
_LAYOUTS = (
    "semantic",
    "semantic",
    "named",
    "named",
    "opaque",
    "opaque",
    "mixed",
    "table",
)


def generate_synthetic_pages(count: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Generate ``count`` pairs of page HTML and main text."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=2 + n % 8)) for n in range(2000)
    ]
    return (_PageGenerator(rng, words).build() for _ in range(count))


class _PageGenerator:
    def __init__(self, rng: random.Random, words: list[str]):
        self._draw = rng
        self._words = words
        self._main = []
        self._layout = rng.choice(_LAYOUTS)
        self._dress = {}

    def build(self) -> tuple[str, str]:
        """Generate a page and return its HTML and main text."""
        if self._draw.random() < 0.03:
            return self._own(self._prose(self._draw.choice((3, 60)))), self._main[0]
        content = self._maybe(
            0.97, lambda: self._article() + self._maybe(0.45, self._comments)
        )
        content += self._maybe(0.2, self._cards)
        columns = [
            self._wrap("main", content) if self._draw.random() < 0.5 else content
        ]
        columns.insert(self._draw.randrange(2), self._maybe(0.5, self._sidebar))
        middle = "".join(columns)
        if self._layout == "table":
            middle = f"<table><tr><td>{'<td>'.join(columns)}</table>"
        top = self._maybe(0.5, self._header) + self._maybe(0.8, self._menu)
        top = self._maybe(0.25, self._notice) + top + self._maybe(0.5, self._advert)
        bottom = self._maybe(0.2, self._form) + self._maybe(0.9, self._footer)
        body = top + middle + bottom + self._maybe(0.2, self._notice)
        if self._draw.random() < 0.08:
            body = content
        for _ in range(self._draw.choice((0, 0, 1, 2))):
            body = self._wrap("wrapper", body)
        if self._draw.random() < 0.04:
            body = f"<form>{body}</form>"
        return f"<html><body>{body}</body></html>", "\n".join(self._main)

    def _wrap(self, part: str, inner: str) -> str:
        """Wrap ``inner`` in a tag and class for the page's layout, cached per part for reuse."""
        if part not in self._dress:
            rng, (tag, class_names) = self._draw, _PAGE_PARTS[part]
            style = (
                rng.choice(_LAYOUTS[:6])
                if self._layout in _LAYOUTS[6:]
                else self._layout
            )
            class_name = (
                f"x{rng.randrange(999)}"
                if style == "opaque"
                else rng.choice(class_names.split())
            )
            tag = tag if style == "semantic" else "div"
            omit_class = (tag != "div" or style == "opaque") and rng.random() < 0.4
            self._dress[part] = tag, "" if omit_class else f' class="{class_name}"'
        tag, attributes = self._dress[part]
        return f"<{tag}{attributes}>{inner}</{tag}>"

    def _maybe(self, probability: float, render) -> str:
        return render() if self._draw.random() < probability else ""

    def _some(self, min_count: int, max_count: int, render) -> str:
        return "".join(
            render() for _ in range(self._draw.randint(min_count, max_count))
        )

    def _phrase(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._draw.choices(self._words, k=self._draw.randint(min_words, max_words))
        )

    def _prose(self, max_words: int) -> str:
        return self._phrase(2, max_words) + self._draw.choice(
            ("", ".", ".", ".", ".", "?")
        )

    def _link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self._phrase(1, max_words)}</a>'

    def _links(self, max_words: int) -> str:
        if self._draw.random() < 0.3:
            return self._some(2, 7, lambda: self._link(max_words) + " | ")
        return (
            f"<ul>{self._some(1, 7, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"
        )

    def _blurb(self, max_words: int) -> str:
        text = self._prose(max_words) + self._maybe(0.3, lambda: " " + self._link())
        return self._draw.choice(("{}", "<p>{}</p>")).format(text)

    def _own(self, text: str) -> str:
        """Record a block as main text and return it, occasionally with its first word as a link."""
        self._main.append(text)
        head, _, tail = text.partition(" ")
        return f'<a href="/">{head}</a> {tail}' if self._draw.random() < 0.15 else text

    def _article(self) -> str:
        rng, heading = self._draw, ""
        if heading_tag := rng.choice(("h1",) * 8 + ("h2", "")):
            heading = f"<{heading_tag}>{self._own(self._prose(12))}</{heading_tag}>"
            heading += self._maybe(
                0.15, lambda: self._wrap("action", "By " + self._link())
            )
            heading = self._wrap("heading", heading) if rng.random() < 0.2 else heading
        template = rng.choice(("<p>{}</p>",) * 8 + ("<div>{}</div>", "{}<br><br>"))
        max_words = rng.choice((4, 15, 60, 60, 120, 300))
        has_inserts = rng.random() < 0.5

        def render_block() -> str:
            extra = self._maybe(0.3 * has_inserts, self._insert)
            return template.format(self._own(self._prose(max_words))) + extra

        blocks = self._some(1, rng.choice((1, 2, 4, 8, 12, 25)), render_block)
        if rng.random() < 0.4:
            blocks = self._wrap("body", blocks)
            blocks += self._maybe(
                0.3, lambda: self._wrap("body", self._some(1, 5, render_block))
            )
        inner = (
            heading
            + blocks
            + self._maybe(0.2, lambda: self._wrap("action", self._links(1)))
        )
        inner += self._maybe(0.08, self._footer) + self._maybe(0.08, self._comments)
        return self._wrap("article", inner) if rng.random() < 0.9 else inner

    def _insert(self) -> str:
        """Generate an element to place between paragraphs: article content or boilerplate."""
        container_template, item_template = self._draw.choice(
            (
                ("{}", "<h2>{}</h2>"),
                ("{}", "<h3>{}</h3>"),
                ("{}", "<pre>{}</pre>"),
                ("<ul>{}</ul>", "<li>{}</li>"),
                ("<blockquote>{}</blockquote>", "<p>{}</p>"),
                ("<figure>{}</figure>", "<figcaption>{}</figcaption>"),
                ("<table>{}</table>", "<tr><td>{}</td></tr>"),
            )
        )
        if self._draw.random() < 0.7:
            max_items = 1 if container_template == "{}" else 4
            items = self._some(
                1, max_items, lambda: item_template.format(self._own(self._prose(12)))
            )
            return container_template.format(items)
        if self._layout == "opaque":
            return self._wrap("advert", self._link(8))
        return self._draw.choice(
            (self._advert, self._notice, self._form, self._sidebar)
        )()

    def _header(self) -> str:
        site_name = self._draw.choice(
            ("<h1>{}</h1>", "<div>{}</div>", "<p>{}</p>", "{}")
        )
        site_name = site_name.format(
            self._link() if self._draw.random() < 0.6 else self._phrase(1, 3)
        )
        extra = self._maybe(0.4, lambda: self._blurb(12)) + self._maybe(0.5, self._menu)
        return self._wrap("header", site_name + extra)

    def _menu(self) -> str:
        return self._wrap("menu", self._links(2))

    def _advert(self) -> str:
        return self._wrap("advert", self._blurb(self._draw.choice((15, 40))))

    def _notice(self) -> str:
        return self._wrap("notice", self._blurb(45) + "<button>OK</button>")

    def _form(self) -> str:
        return (
            f"<form>{self._blurb(20)}<label>{self._phrase(1, 3)}</label><input></form>"
        )

    def _footer(self) -> str:
        inner = self._some(1, 2, lambda: self._blurb(25)) + self._maybe(
            0.4, lambda: self._links(2)
        )
        return self._wrap("footer", inner)

    def _caption(self) -> str:
        return self._maybe(0.6, lambda: f"<h3>{self._phrase(1, 3)}</h3>")

    def _sidebar(self) -> str:
        inner = self._some(0, 3, lambda: self._blurb(60)) + self._maybe(
            0.7, lambda: self._links(8)
        )
        return self._wrap(
            "sidebar", self._caption() + inner + self._maybe(0.2, self._advert)
        )

    def _cards(self) -> str:
        def render_card() -> str:
            return self._wrap("card", f"<h3>{self._link(8)}</h3>{self._blurb(30)}")

        return self._wrap("sidebar", self._caption() + self._some(2, 4, render_card))

    def _comments(self) -> str:
        author_template = self._draw.choice(
            ("<div>{}</div>", '<p><a href="/">{}</a></p>', "<b>{}</b>", "")
        )
        max_words = self._draw.choice((15, 50, 120))

        def render_comment() -> str:
            text = self._some(1, 2, lambda: f"<p>{self._prose(max_words)}</p>")
            return self._wrap(
                "comment", author_template.format(self._phrase(1, 4)) + text
            )

        inner = (
            self._caption()
            + self._some(1, 7, render_comment)
            + self._maybe(0.3, self._form)
        )
        return self._wrap("comments", inner)
