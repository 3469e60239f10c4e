"""Generate labelled training pages by rendering a page's own words in a random site layout.

Pages with explicit article markup generalise poorly to pages without it. These layouts add variety: semantic tags and
descriptive, obfuscated or missing class names, with menus, notices, adverts, sidebars, forms and comments around and
inside the article. The article's own elements and headings often get names that resemble boilerplate.
"""

import random
import re
import string
from collections.abc import Callable, Mapping
from html import escape

from plantshift.llm import site_words

# The semantic HTML tag for each page part that has one.
SEMANTIC_TAGS = {
    "menu": "nav",
    "sidebar": "aside",
    "footer": "footer",
    "header": "header",
    "title": "header",
    "article": "article",
    "content": "main",
}
# (container, item) templates for article content other than paragraphs.
EMBEDDED_BLOCK_TEMPLATES = (
    ("<ul>{}</ul>", "<li>{}</li>"),
    ("<ol>{}</ol>", "<li><p>{}</p></li>"),
    ("<ol>{}</ol>", "<li><h3>{}</h3><p>{}</p></li>"),
    ("<ul>{}</ul>", "<li>{}<ul><li>{}</ul></li>"),
    ("<dl>{}</dl>", "<dt>{}</dt><dd>{}</dd>"),
    ("<table>{}</table>", "<tr><td>{}</td><td>{}</td></tr>"),
    ("<table><tbody>{}</tbody></table>", "<tr><th>{}<td>{}<td>{}"),
    (
        "{}",
        "<table><caption>{}</caption><thead><tr><th>{}<th>{}</thead><tr><td>{}<td>{}</table>",
    ),
    ("<blockquote>{}</blockquote>", "<p>{}</p>"),
    ("{}", "<blockquote>{}</blockquote>"),
    ("{}", "<figure><img><figcaption>{}</figcaption></figure>"),
    ("{}", "<details><summary>{}</summary><p>{}</p></details>"),
    ("{}", "<pre><code>{}</code></pre>"),
    ("<div>{}</div>", "<p>{}</p>"),
)
_MAIN_TEXT_PATTERN = re.compile("\x01([^\x02]*)\x02")


def generate_synthetic_page(
    words: list[str], seed: int, names: Mapping[str, str] = site_words.PART_NAMES
) -> tuple[str, list[str]]:
    """Return the HTML of a page generated from ``words``, and its main text blocks in order.

    Class names and ids come from ``names``. Boilerplate that is identifiable only by name gets a common one.
    """
    # Drop the copyright sign from the source page's footer, which would otherwise appear throughout the article.
    vocabulary = [
        word.strip(".")
        for word in words
        if word.strip(".") and word.isprintable() and "©" not in word
    ]
    annotated_html = _PageGenerator(
        vocabulary or ["text"], random.Random(seed), names
    ).page()
    return _MAIN_TEXT_PATTERN.sub("", annotated_html), _MAIN_TEXT_PATTERN.findall(
        annotated_html
    )


class _PageGenerator:
    """Generates one random page. Each main text block is prefixed with its plain text between two control characters."""

    def __init__(self, words: list[str], rng: random.Random, names: Mapping[str, str]):
        self._words = words
        self._draw = rng
        self._names = names
        self._semantic_share = rng.choice([0, 0, 0.6, 1])
        self._named_share = rng.choice([0, 0, 0.5, 0.9, 1])
        self._opaque = rng.random() < 0.4
        self._line_tag = rng.choices(["p", "div"], [8, 1])[0]
        self._line_class = f' class="{self._one_of(site_words.PARAGRAPH_NAMES)}"'
        self._line_class_share = rng.choice([0, 0, 0, 0.3, 0.7, 1])
        self._line_wrapper = self._box("body", "{}") if rng.random() < 0.1 else "{}"

    def page(self) -> str:
        title, site = self._text(2, 10), self._text(1, 3)
        head_title = self._draw.choice(
            ["", title, title, f"{title} | {site}", f"{site} - {title}", site]
        )
        body = (
            self._bare_body(title)
            if self._chance(0.12)
            else self._boxed_body(title, site)
        )
        return f"<html><head><title>{escape(head_title)}</title></head><body>{body}</body></html>"

    def _bare_body(self, title: str) -> str:
        above = self._some_of(
            0.5, lambda: self._links(1, 2), lambda: self._stock("notice")
        )
        footer_builders = self._draw.sample(
            [lambda: self._links(1, 2), lambda: self._stock("footer")], 2
        )
        below = self._some_of(0.3, self._flat_comments) + self._some_of(
            0.55, *footer_builders
        )
        return f"{above}<h1>{self._main(title)}</h1>{self._body()}{below}"

    def _boxed_body(self, title: str, site: str) -> str:
        after = self._some_of(
            0.2, self._advert, self._sidebar, self._notice
        ) + self._some_of(0.5, self._comments)
        main_column = (
            self._some_of(0.15, self._menu, self._advert, self._notice)
            + self._article(title)
            + after
        )
        columns = [
            self._wrapped("content", main_column, 0.5),
            self._some_of(0.55, self._sidebar),
        ]
        self._draw.shuffle(columns)
        content = (
            "<table><tr><td>{}<td>{}</table>".format(*columns)
            if self._chance(0.06)
            else "".join(columns)
        )
        above = self._some_of(
            0.5, self._notice, lambda: self._header(site), self._menu, self._advert
        )
        below = self._some_of(
            0.3, self._form, self._advert, self._notice
        ) + self._some_of(0.8, self._footer)
        body = self._wrapped(
            "layout", above + self._wrapped("layout", content, 0.4) + below, 0.4
        )
        return f"<form>{body}</form>" if self._chance(0.04) else body

    def _article(self, title: str) -> str:
        tag = self._draw.choices(["h1", "h2", "h3", "div"], [14, 4, 1, 1])[0]
        headline = f"<{tag}>{self._main(title, 0.1)}</{tag}>" * self._chance(0.88)
        byline = self._some_of(
            0.25,
            lambda: self._wrapped(
                "byline", f"<p>{self._main(self._signature(), 0)}</p>", 0.7
            ),
        )
        header = self._wrapped(
            "title",
            headline + self._some_of(0.2, self._paragraph) + byline,
            0.35 * bool(headline),
        )
        footer = self._some_of(
            0.15, self._menu, self._teasers, lambda: self._footer(True)
        )
        footer += self._some_of(
            0.35, self._draw.choice([self._flat_comments, lambda: self._comments(True)])
        )
        body = (
            self._some_of(0.12, self._furniture)
            + self._wrapped("body", self._body(), 0.5)
            + footer
        )
        if self._chance(0.06):
            return (
                header
                + self._some_of(0.3, lambda: self._sidebar(True))
                + self._box("article", body)
            )
        return self._box("article", header + body)

    def _body(self) -> str:
        style = self._draw.choice(["flat", "flat", "section", "div", "chunks"])
        chunk_template = self._box("body", "{}")
        parts = []
        for index in range(self._draw.choice([1, 1, 1, 2, 2, 3, 5])):
            text = (
                self._phrase(site_words.ARTICLE_HEADINGS)
                if self._chance(0.45)
                else self._text(1, 6)
            )
            topic = (
                self._phrase(site_words.ARTICLE_HEADINGS) if self._chance(0.3) else text
            )
            id_attr = (
                f' id="{escape("-".join(topic.lower().split()))}"'
                * self._chance(0.6)
                * ("Comm" not in topic)
            )
            is_wrapped = style in ("section", "div") and (index or self._chance(0.4))
            tag = self._one_of("h2 h2 h3 h4")
            heading = (
                f"<{tag}{'' if is_wrapped else id_attr}>{self._main(text)}</{tag}>"
                * self._chance(0.8 * (index > 0))
            )
            section = heading + self._paragraphs()
            parts.append(
                f"<{style}{id_attr}>{section}</{style}>" if is_wrapped else section
            )
        if style == "chunks":
            return "".join(
                chunk_template.replace("{}", part) + self._some_of(0.4, self._furniture)
                for part in parts
            )
        return "".join(parts)

    def _paragraphs(self) -> str:
        return "".join(
            self._paragraph()
            + self._some_of(0.15, self._inset)
            + self._some_of(0.15, self._furniture)
            for _ in range(self._draw.choice([1, 1, 2, 2, 3, 6]))
        )

    def _paragraph(self) -> str:
        inner_html = self._main(self._prose(self._draw.choice([8, 25, 25, 70])))
        if self._chance(0.08):
            name = self._name(self._one_of("advert notice"), True)
            inner_html += f' <span class="{name}">{escape(self._prose(8))}</span>'
        attributes = self._line_class * self._chance(self._line_class_share)
        return self._line_wrapper.replace(
            "{}", f"<{self._line_tag}{attributes}>{inner_html}</{self._line_tag}>"
        )

    def _inset(self) -> str:
        container, item = self._draw.choice(EMBEDDED_BLOCK_TEMPLATES)
        builders = [
            self._draw.choice([lambda: self._text(1, 4), lambda: self._prose(20)])
            for _ in range(5)
        ]
        indices = range(self._draw.randint(1, 4) if container != "{}" else 1)
        items = "".join(
            item.format(
                *(self._main(build()) for build in builders[: item.count("{}")])
            )
            for _ in indices
        )
        return self._wrapped("inset", container.format(items), 0.25)

    def _main(self, text: str, link_probability: float = 0.02) -> str:
        """Render a main text block. Some or all of it may be a link, or an inline element with a benign class name."""
        offset = self._draw.randint(0, len(text))
        if self._chance(0.1):
            name = self._name(
                self._one_of("body byline comments inset layout sidebar title")
            )
            markup = f'<span class="{name}">{escape(text[: offset // 2])}</span>{escape(text[offset // 2 :])}'
        else:
            offset = (
                len(text)
                if self._chance(link_probability)
                else min(offset, 30) * self._chance(0.1)
            )
            markup = f'<a href="#">{escape(text[:offset])}</a>' * (offset > 0) + escape(
                text[offset:]
            )
        return f"\x01{text}\x02{markup}"

    def _furniture(self) -> str:
        """Render in-article boilerplate, which is always identifiable by its tag, name, text or links."""
        if self._chance(0.35):
            return self._draw.choice([self._menu, self._teasers, self._form])()
        return self._draw.choice(
            [self._advert, self._advert, self._notice, self._notice, self._sidebar]
        )(True)

    def _advert(self, identifiable: bool = False) -> str:
        return self._message("advert", identifiable)

    def _notice(self, identifiable: bool = False) -> str:
        return self._message("notice", identifiable)

    def _message(self, part: str, identifiable: bool) -> str:
        if self._chance(0.4):
            return self._wrapped(part, self._stock(part), 0.8)
        if self._chance(0.5):
            return (
                self._box(
                    part,
                    escape(self._prose(25)),
                    identifiable,
                    self._one_of("div div p span"),
                )
                + "<hr>"
            )
        return self._box(
            part,
            self._some_of(0.3, lambda: self._line(4, "h3 div")) + self._blurb(),
            identifiable,
        )

    def _menu(self) -> str:
        return self._box(
            "menu", self._some_of(0.25, lambda: self._stock("menu")) + self._links(1, 2)
        )

    def _header(self, site: str) -> str:
        tag = self._one_of("h1 h1 h2 div p")
        brand = self._draw.choice(["{}", "<a href=/>{}</a>"]).format(escape(site))
        return self._box(
            "header",
            f"<{tag}>{brand}</{tag}>"
            + self._some_of(0.4, lambda: self._line(9), self._menu),
        )

    def _footer(self, identifiable: bool = False) -> str:
        prefix = self._some_of(0.35, lambda: self._links(1, 2), self._blurb)
        use_stock_line = self._chance(0.7)
        return self._box(
            "footer",
            prefix + (self._stock("footer") if use_stock_line else self._line(9)),
            identifiable,
        )

    def _sidebar(self, identifiable: bool = False) -> str:
        parts = self._some_of(
            0.45,
            lambda: self._line(3, "h2 h3"),
            self._blurb,
            self._teasers,
            self._advert,
        )
        return self._box("sidebar", parts or self._blurb(), identifiable)

    def _teasers(self) -> str:
        heading = self._some_of(0.7, lambda: self._heading(site_words.TEASER_HEADINGS))
        if self._chance(0.6):
            return self._box("sidebar", heading + self._links(3, 9))
        card_template = self._box(
            self._one_of("article layout"), '<h3><a href="#">{}</a></h3><p>{}</p>'
        )
        cards = [
            card_template.format(escape(self._text(3, 9)), escape(self._prose(35)))
            for _ in range(4)
        ]
        return self._box(
            "sidebar", heading + "".join(cards[: self._draw.randint(2, 4)])
        )

    def _form(self) -> str:
        return f"<form>{self._line(12, 'label p div h3')}{self._some_of(0.3, self._blurb)}<input></form>"

    def _comments(self, identifiable: bool = False) -> str:
        if self._chance(0.25):
            return self._box(
                "comments", self._remarks("li"), True, self._one_of("ol ul")
            )
        heading = self._some_of(0.6, lambda: self._heading(site_words.COMMENT_HEADINGS))
        return self._box(
            "comments",
            heading + self._thread() + self._some_of(0.3, self._form),
            identifiable and not heading,
        )

    def _flat_comments(self) -> str:
        return self._heading(site_words.COMMENT_HEADINGS) + self._thread()

    def _thread(self) -> str:
        tag = self._one_of("div div li article p")
        return (
            f"<ol>{self._remarks(tag)}</ol>"
            if tag == "li"
            else self._wrapped("layout", self._remarks(tag), 0.3)
        )

    def _remarks(self, tag: str) -> str:
        max_words = self._draw.choice([15, 40, 120])
        count = self._draw.choice([1, 2, 3, 4, 7])
        author = self._draw.choice(
            [
                "",
                "<b>{0}</b> ",
                "<h4>{0}</h4>",
                self._box("byline", "{0}"),
                "<p><b>{0}</b></p>",
            ]
        )
        body = self._draw.choice(
            [
                "<p>{1}</p>",
                "<p>{1}</p>",
                "<div>{1}</div>",
                self._box("body", "<p>{1}</p>"),
            ]
        )
        template = self._box(
            "comments",
            author + body + '<a href="#">Reply</a>' * self._chance(0.3),
            tag=tag,
        )
        template = (
            self._draw.choice(["<p>{1}</p>", "<p><b>{0}</b> {1}</p>"])
            if tag == "p"
            else template
        )
        return "".join(
            template.format(escape(self._signature()), escape(self._prose(max_words)))
            for _ in range(count)
        )

    def _links(self, min_words: int, max_words: int) -> str:
        links = [
            f'<a href="#">{escape(self._text(min_words, max_words))}</a>'
            for _ in range(self._draw.randint(2, 5))
        ]
        if self._chance(0.5):
            return self._box(
                self._one_of("layout menu"), "<li>".join(["", *links]), tag="ul"
            )
        return "<{0}>{1}</{0}>".format(
            self._one_of("div p"), self._draw.choice([" | ", " "]).join(links)
        )

    def _wrapped(self, part: str, inner_html: str, probability: float) -> str:
        return self._box(part, inner_html) if self._chance(probability) else inner_html

    def _box(
        self,
        part: str,
        inner_html: str,
        identifiable: bool = False,
        tag: str | None = None,
    ) -> str:
        """Render the container for a page part. If ``identifiable``, its tag or name always identifies the part."""
        is_semantic = (
            not tag and part in SEMANTIC_TAGS and self._chance(self._semantic_share)
        )
        tag = (
            SEMANTIC_TAGS[part]
            if is_semantic
            else tag or self._one_of("div div div section")
        )
        identifiable = identifiable and not is_semantic
        names = [self._name(part, identifiable)] * (
            identifiable or self._chance(self._named_share)
        )
        if part in ("article", "body", "content") and self._chance(0.25):
            names.append(
                self._one_of(
                    self._draw.choice(
                        [site_words.MISLEADING_NAMES, site_words.PARAGRAPH_NAMES]
                    )
                )
            )
        names += [
            "".join(self._draw.choices(string.ascii_lowercase, k=6))
        ] * self._opaque
        attribute = "id" if len(names) == 1 and self._chance(0.3) else "class"
        return (
            f'<{tag} {attribute}="{" ".join(names)}">{inner_html}</{tag}>'
            if names
            else f"<{tag}>{inner_html}</{tag}>"
        )

    def _name(self, part: str, identifiable: bool = False) -> str:
        choices = (site_words.PART_NAMES if identifiable else self._names)[part].split()
        words = [self._draw.choice(choices[:2] if self._chance(0.3) else choices)]
        if self._chance(0.5):
            words.insert(
                self._draw.randrange(2),
                self._one_of(self._names[self._one_of("article body layout layout")]),
            )
        return self._draw.choice(
            ["-", "-", "_", "__"] + [""] * (min(map(len, words)) > 4)
        ).join(words)

    def _heading(self, phrases: str) -> str:
        tag = self._one_of("h2 h2 h3 h3 h4 div p")
        return f"<{tag}>{self._phrase(phrases)}</{tag}>"

    def _stock(self, part: str) -> str:
        suffix = self._some_of(0.4, lambda: f" {escape(self._text(1, 5))}")
        tag = self._one_of("p div")
        line = self._phrase(site_words.STOCK_LINES[part]) + suffix
        return f"<hr>{line}<hr>" if self._chance(0.15) else f"<{tag}>{line}</{tag}>"

    def _blurb(self) -> str:
        return f"<p>{escape(self._prose(self._draw.choice([15, 60])))}</p>"

    def _line(self, max_words: int, tags: str = "p div") -> str:
        tag = self._one_of(tags)
        return f"<{tag}>{escape(self._text(1, max_words))}</{tag}>"

    def _signature(self) -> str:
        return self._text(
            1, 3
        ) + f" {self._draw.randint(1, 30)} {self._text(1, 2)}" * self._chance(0.5)

    def _prose(self, max_words: int) -> str:
        return self._text(max(1, max_words // 5), max_words) + "." * self._chance(0.88)

    def _text(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._draw.choices(self._words, k=self._draw.randint(min_words, max_words))
        )

    def _phrase(self, phrases: str) -> str:
        return self._draw.choice(phrases.split("|")).format(self._draw.randint(2, 99))

    def _one_of(self, words: str) -> str:
        return self._draw.choice(words.split())

    def _some_of(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(build() for build in builders if self._chance(probability))

    def _chance(self, probability: float) -> bool:
        return self._draw.random() < probability
