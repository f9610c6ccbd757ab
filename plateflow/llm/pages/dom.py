"""Parse an HTML page into a tree of block elements and text nodes, and extract node features."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

# Elements whose content is never rendered as page text.
_INVISIBLE_TAGS = {
    *"script style title template noscript svg canvas iframe object audio video".split()
}
_INVISIBLE_TAGS |= {*"select textarea button datalist".split()}
# Prose tags contain or structure body text; container tags divide a page into regions.
_PROSE_TAGS = {
    *"p h1 h2 h3 h4 h5 h6 pre blockquote ul ol li dl dt dd figure figcaption".split()
}
_PROSE_TAGS |= {*"table caption thead tbody tfoot tr td th details summary".split()}
_CONTAINER_TAGS = {
    *"div section article main header hgroup footer nav aside menu form".split()
}
_CONTAINER_TAGS |= {*"fieldset legend address dialog center".split()}
_VOID_TAGS = {*"area base br col embed hr img input link meta source track wbr".split()}
# Open elements that each start tag implicitly closes. Every block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}
_TRUNCATED_TAG_REGEX = re.compile(r"<(?:[/!a-zA-Z][^<>]*+)?\Z")

# Keywords in a tag, class, id or role that suggest boilerplate or article content, respectively.
BOILERPLATE_WORDS = (
    "nav navigation navbar menu breadcrumb crumb pagination pager toolbar topbar masthead banner "
    "footer foot contentinfo copyright legal aside sidebar side rail widget complementary related "
    "recommended popular trending teaser tag share sharing social cookie consent gdpr notice alert "
    "dialog modal popup overlay newsletter subscribe signup login search form ad advert "
    "advertisement advertising promo sponsor sponsored comment reply replies response discussion"
).split()
ARTICLE_WORDS = "article main content post entry story body text prose".split()


@dataclass(slots=True)
class Node:
    """An HTML element or a text node (tag `#text`). Counts include all descendants."""

    parent: int
    depth: int
    tag: str
    names: tuple[str, ...] = ()
    hint: str = "none"
    text: str = ""
    chars: int = 0
    linked: int = 0
    fields: int = 0
    # The counts below exclude boilerplate subtrees. A story is an article with a headline.
    prose: int = 0
    headlines: int = 0
    articles: int = 0
    stories: int = 0


def parse_page(html: str) -> list[Node]:
    """Parse HTML into a list of nodes in document order, starting with the root.

    Accepts any string. Unclosed tags are implicitly closed at the end of the input.
    """
    builder = _TreeBuilder()
    # Python's parser rejects some marked sections, which browsers treat as comments.
    builder.feed(_TRUNCATED_TAG_REGEX.sub("", html).replace("<![", "<!"))
    builder.close()
    builder.end_run()
    nodes = builder.nodes
    for node in reversed(nodes[1:]):
        parent = nodes[node.parent]
        parent.chars += node.chars
        parent.linked += node.linked
        parent.fields += node.fields
        if node.headlines and node.prose > 4 * node.headlines:
            node.stories += node.hint == "article"
            node.hint = "wrapper" if node.hint == "furniture" else node.hint
        if node.hint != "furniture":
            parent.prose += node.prose
            parent.headlines += node.headlines
            parent.articles += node.articles
            parent.stories += node.stories
    return nodes


def node_features(nodes: list[Node]) -> list[list[str]]:
    """Extract markup features for each node, both standalone and relative to its siblings."""
    features, root = [["whole page"]], nodes[0]
    prose_before = [0] * len(nodes)
    h1_parents = {node.parent for node in nodes if node.tag == "h1"}
    for node in nodes[1:]:
        parent, tag = nodes[node.parent], node.tag
        kind = "text" if node.text else "prose" if tag in _PROSE_TAGS else "region"
        if node.text and parent.tag in _PROSE_TAGS and node.chars == parent.chars:
            features.append(["any node", "whole text"])
            continue
        link_density_bin = -(-4 * node.linked // max(node.chars, 1))
        prose_share_bin = min(4 * node.prose // max(parent.prose, 1), 3)
        position_bin = min(3 * prose_before[node.parent] // max(parent.prose, 1), 2)
        headline = _location_label(node.headlines, parent.headlines)
        article = _location_label(node.articles, parent.articles)
        features.append(
            [
                "any node",
                f"tag {tag}",
                f"tag {tag} in {parent.hint}",
                f"{kind} in {parent.tag}",
                f"hint {node.hint}",
                f"{kind} hint {node.hint} in {parent.hint}",
                f"{kind} hint {node.hint} article {article} headline {headline}",
                f"{kind} hint {node.hint} share {prose_share_bin} headline {headline}",
                f"{kind} article {article} headline {headline} under {parent.tag == 'article'}",
                f"{kind} story {_location_label(node.stories, parent.stories)}",
                f"{kind} hint {node.hint} beside title {node.parent in h1_parents}",
                f"{kind} share {prose_share_bin} place {position_bin}",
                f"{kind} links {link_density_bin}",
                f"{tag} links {link_density_bin}",
                f"{kind} size {min(node.chars.bit_length(), 10)}",
                f"{kind} fields {node.fields > 0} of page {3 * node.prose // (root.prose + 1) > 0}",
                *node.names,
            ]
        )
        if node.hint != "furniture":
            prose_before[node.parent] += node.prose
    return features


def _location_label(node_count: int, parent_count: int) -> str:
    return "here" if node_count else "beside" if parent_count else "nowhere"


@lru_cache(maxsize=1 << 12)
def _extract_element_hints(tag: str, labels: str) -> tuple[tuple[str, ...], str]:
    """Return an element's class, id and role tokens, and a hint inferred from them and its tag."""
    tokens = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", labels)}
    words = {tag, *tokens, *(token.removesuffix("s") for token in tokens)}
    if tag in ("article", "main") and "comment" not in words and "teaser" not in words:
        hint = "article"
    elif not words.isdisjoint(BOILERPLATE_WORDS):
        hint = "furniture"
    elif not words.isdisjoint(("header", "head", "top")):
        hint = "header"
    else:
        hint = "none" if words.isdisjoint(ARTICLE_WORDS) else "article"
    return tuple(sorted(tokens)), hint


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node(0, 0, "#page")]
        self._open, self._open_tags = [0], Counter()
        self._run: list[str] = []
        self._linked, self._in_link = 0, False
        self._unseen, self._unseen_depth = "", 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unseen_depth:
            self._unseen_depth += tag == self._unseen
            return
        current = self.nodes[self._open[-1]]
        current.fields += tag in ("input", "select", "textarea", "button")
        labels = (
            value for name, value in attrs if name in ("class", "id", "role") and value
        )
        names, hint = _extract_element_hints(tag, " ".join(labels))
        if tag in _INVISIBLE_TAGS or (attrs and _is_hidden(tag, dict(attrs))):
            self._unseen, self._unseen_depth = tag, 1
        elif tag in _PROSE_TAGS or tag in _CONTAINER_TAGS:
            self.end_run()
            while self.nodes[self._open[-1]].tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close_innermost()
            self._open_node(tag, names, hint)
        elif tag in ("br", "hr"):
            self._run.append(" ")
        elif hint == "furniture" and current.tag not in _PROSE_TAGS:
            if tag not in _VOID_TAGS and tag not in ("html", "body"):
                self.end_run()
                self._open_node(tag, names, hint)
        if tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._unseen_depth:
            self._unseen_depth -= tag == self._unseen
            return
        self._in_link &= tag != "a"
        if self._open_tags[tag]:
            self.end_run()
            while self._close_innermost() != tag:
                pass
        elif tag == "p":
            self.end_run()

    def handle_data(self, data: str) -> None:
        if not self._unseen_depth:
            self._run.append(data)
            self._linked += len(data) * self._in_link

    def end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            num_chars = len(text)
            link_chars = min(self._linked, len(text))
            node = Node(
                self._open[-1], len(self._open), "#text", text=text, chars=num_chars
            )
            node.linked, node.prose = link_chars, num_chars - link_chars
            node.headlines = node.prose if self._open_tags["h1"] else 0
            self.nodes.append(node)
        self._run, self._linked = [], 0

    def _open_node(self, tag: str, names: tuple[str, ...], hint: str) -> None:
        node = Node(
            self._open[-1],
            len(self._open),
            tag,
            names,
            hint,
            articles=hint == "article",
        )
        self._open.append(len(self.nodes))
        self._open_tags[tag] += 1
        self.nodes.append(node)

    def _close_innermost(self) -> str:
        tag = self.nodes[self._open.pop()].tag
        self._open_tags[tag] -= 1
        return tag


def _is_hidden(tag: str, attrs: dict[str, str | None]) -> bool:
    """Return whether a container or span has the `hidden` attribute or `display: none`.

    Limited to elements that require an end tag, since an omitted end tag would otherwise cause
    the rest of the page to be skipped.
    """
    style = (attrs.get("style") or "").replace(" ", "").lower()
    return (tag in _CONTAINER_TAGS or tag == "span") and (
        "hidden" in attrs or "display:none" in style
    )
