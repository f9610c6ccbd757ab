"""Synthetic training pages for the default extractor, for users without labelled data.

The words are random. Layouts vary in the features extraction depends on: semantic tags, divs with
and without a class or id, tables, article length, and boilerplate around and inside the article.
"""

from __future__ import annotations

from random import Random

from plateflow.llm.pages.dom import ARTICLE_WORDS, BOILERPLATE_WORDS

_NEUTRAL_NAMES = "wrapper container page row col inner grid box block layout".split()
_BLOCK_KINDS = [
    "p"
] * 12 + "div div linked linked h2 h3 ul ol table quote pre figure bare".split()
_COMMENT_TAGS = ["div", "li", "article", 'div class="comment"', 'div class="text"']


def generate_labelled_pages(count: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate (html, main text) pairs, with one content block per line of text."""
    rng = Random(seed)
    return [_PageGenerator(rng).page() for _ in range(count)]


class _PageGenerator:
    def __init__(self, rng: Random):
        self._random, self._pick = rng, rng.choice
        self._blocks: list[str] = []
        self._is_marked = False

    def page(self) -> tuple[str, str]:
        html = self._article()
        self._is_marked = "<h1>" in html and not html.startswith("<div>")
        for _ in range(self._pick([0, 0, 1, 1, 2, 3])):
            html = self._layout(self._furniture(0, 1) + html + self._furniture(0, 2))
        banner = self._maybe(0.5, self._site_header())
        body = banner + self._furniture(0, 3) + html + self._furniture(0, 3)
        head = f"<head><title>{self._words(3, 9)}</title></head>"
        return f"<html>{head}<body>{body}</body></html>", "\n".join(self._blocks)

    def _article(self) -> str:
        title = ""
        if heading_tag := self._pick(["h1"] * 7 + ["h2", "h2", ""]):
            title = f"<{heading_tag}>{self._content(1, 12)}</{heading_tag}>"
        start_tag = self._pick(
            ["article", "article", "main", *[self._named(ARTICLE_WORDS)] * 2, "div"]
        )
        if title and start_tag != "div" and self._random.random() < 0.2:
            title = _render_element(
                self._pick(["header", 'div class="entry-header"']), title
            )
        body = self._body(self._pick([1, 1, 2, 3, 5, 8, 14]))
        if self._random.random() < 0.3:
            body = _render_element(
                self._pick([self._named(ARTICLE_WORDS), "div", "section"]), body
            )
        for _ in range(self._pick([0, 0, 0, 0, 1, 4]) if start_tag != "div" else 0):
            section_tag = self._pick(
                ["section", "div", self._named(ARTICLE_WORDS + _NEUTRAL_NAMES)]
            )
            body += _render_element(section_tag, self._body(self._pick([1, 1, 3])))
        return _render_element(
            start_tag, title + body + self._maybe(0.25, self._named_furniture())
        )

    def _body(self, n_blocks: int) -> str:
        return "".join(
            self._block() + self._maybe(0.08, self._named_furniture())
            for _ in range(n_blocks)
        )

    def _block(self) -> str:
        match self._pick(_BLOCK_KINDS):
            case "p" | "div" as tag:
                return _render_element(
                    tag, self._content(1, self._pick([3, 15, 40, 120]))
                )
            case "linked":
                before = self._words(1, 20)
                link = self._words(1, 5)
                after = self._words(1, 9)
                self._blocks.append(f"{before} {link} {after}")
                return f'<p>{before} <a href="/">{link}</a> {after}</p>'
            case "ul" | "ol" as tag:
                return _render_element(
                    tag, "".join(f"<li>{self._content(1, 12)}" for _ in range(3))
                )
            case "table":
                rows = (
                    f"<tr><th>{self._content(1, 3)}<td>{self._content(1, 5)}"
                    for _ in range(2)
                )
                return _render_element(
                    "table", self._maybe(0.5, "<tbody>") + "".join(rows)
                )
            case "quote":
                return _render_element(
                    "blockquote", self._maybe(0.5, "<p>") + self._content(4, 40)
                )
            case "figure":
                return f"<figure><img><figcaption>{self._content(2, 12)}</figcaption></figure>"
            case "bare":
                return f"{self._content(8, 80)}<p>{self._content(2, 30)}</p>"
            case tag:
                return _render_element(tag, self._content(1, 9))

    def _layout(self, inner: str) -> str:
        match self._pick(
            ["neutral"] * 4 + ["content", "content", "main", "table", "misleading"]
        ):
            case "neutral":
                return _render_element(
                    self._pick(["div", self._named(_NEUTRAL_NAMES)]), inner
                )
            case "content":
                return _render_element(self._named(["content", "main"]), inner)
            case "table":
                return (
                    f"<table><tr><td>{self._links()}</td><td>{inner}</td></tr></table>"
                )
            case "misleading" if "<h1>" in inner and sum(map(len, self._blocks)) > 300:
                return _render_element(
                    self._pick(['div class="has-sidebar"', "form"]), inner
                )
        return _render_element("main", inner)

    def _site_header(self) -> str:
        template = self._pick(
            ['<h1><a href="/">{}</a></h1>', "<h1>{}</h1>", "<div>{}</div>", "{}"]
        )
        inner = template.format(self._words(1, 3)) + self._maybe(
            0.4, f"<p>{self._words(3, 12)}</p>"
        )
        start_tag = self._pick(["header", self._named(["header", "top"])])
        return _render_element(start_tag, inner + self._maybe(0.5, self._links()))

    def _furniture(self, min_blocks: int, max_blocks: int) -> str:
        builders = [self._named_furniture] * 2 + [self._anonymous_furniture]
        return "".join(
            self._pick(builders)()
            for _ in range(self._random.randint(min_blocks, max_blocks))
        )

    def _named_furniture(self) -> str:
        prose = "".join(
            f"<p>{self._words(4, 70)}</p>" for _ in range(self._pick([1, 1, 3]))
        )
        heading = self._maybe(
            0.4, _render_element(self._pick(["h2", "h3"]), self._words(1, 3))
        )
        match self._pick(
            ["links", "line", "line", "prose", "form", "comments", "paragraph"]
        ):
            case "links":
                inner = heading + self._links()
            case "line":
                inner = self._words(2, 25)
            case "prose":
                inner = heading + prose
            case "form":
                inner = f"<p>{self._words(3, 20)}</p><label>{self._words(1, 2)}</label><input>"
            case "comments":
                comment_tag = self._pick(_COMMENT_TAGS)
                thread = _render_element(
                    comment_tag, f"<b>{self._words(1, 2)}</b>{prose}"
                ) * self._pick([1, 2, 6])
                start_tag = self._named(["comments", "discussion", "replies"])
                return _render_element(start_tag, heading + thread)
            case _:
                start_tag = self._named(
                    BOILERPLATE_WORDS, self._pick(["p", "p", "ul", "span"])
                )
                return _render_element(start_tag, self._words(2, 25))
        tags = ["nav", "aside", "footer", "form", *[self._named(BOILERPLATE_WORDS)] * 5]
        return _render_element(self._pick(tags), inner)

    def _anonymous_furniture(self) -> str:
        inner = self._pick(
            [self._links(), self._links(), f"{self._words(2, 9)}<input>"]
        )
        if sum(map(len, self._blocks)) > 400 and self._random.random() < 0.6:
            heading = self._maybe(0.6, _render_element("h3", self._words(1, 3)))
            note = self._maybe(0.5, "<p>") + self._words(2, 16)
            sidebar = f"{heading}<p>{self._words(8, 40)}</p>{self._links()}"
            prose_options = (
                [heading + self._other_prose()] * 2 if self._is_marked else []
            )
            inner = self._pick([note, sidebar, *prose_options])
        return _render_element(
            self._pick(["div", "section", self._named(_NEUTRAL_NAMES)]), inner
        )

    def _other_prose(self) -> str:
        """Generate teasers or comments.

        These are only identifiable as boilerplate next to a clearly marked-up article.
        """
        teaser = (
            f'<h3><a href="/">{self._words(3, 9)}</a></h3><p>{self._words(3, 25)}</p>'
        )
        comment = f"<b>{self._words(1, 2)}</b><p>{self._words(5, 90)}</p>"
        item = _render_element(
            self._pick(["div", "article", "li"]), self._pick([teaser, comment])
        )
        return self._pick([f"<p>{self._words(10, 70)}</p>", item, item * 2, item * 5])

    def _links(self) -> str:
        max_words = self._pick([1, 2, 9])
        links = [
            f'<a href="/">{self._words(1, max_words)}</a>'
            for _ in range(self._pick([2, 4, 7]))
        ]
        return self._pick([" | ".join(links), f"<ul><li>{'<li>'.join(links)}</ul>"])

    def _named(self, keywords: list[str], tag: str = "") -> str:
        suffix = self._maybe(0.3, f"-{self._pick(_NEUTRAL_NAMES)}")
        attribute = f'{self._pick(["class", "id"])}="{self._pick(keywords)}{suffix}"'
        return f"{tag or self._pick(['div', 'div', 'div', 'section'])} {attribute}"

    def _content(self, min_words: int, max_words: int) -> str:
        self._blocks.append(self._words(min_words, max_words))
        return self._blocks[-1]

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._random.randint(min_words, max_words)
        return " ".join(f"{self._random.getrandbits(20):x}" for _ in range(count))

    def _maybe(self, prob: float, html: str) -> str:
        return html if self._random.random() < prob else ""


def _render_element(start_tag: str, inner: str) -> str:
    return f"<{start_tag}>{inner}</{start_tag.partition(' ')[0]}>"
