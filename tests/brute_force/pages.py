"""Reference page parsers that build a full DOM tree with the standard library's HTML parser."""

from __future__ import annotations

import re
from datetime import datetime
from html.parser import HTMLParser


class Node:
    def __init__(self, tag, attributes, parent):
        self.tag = tag
        self.attributes = dict(reversed(attributes))
        self.parent = parent
        self.children = []

    def all(self, tag, classes="", **attributes):
        matches = []
        for child in self.children:
            if isinstance(child, Node):
                has_classes = set(classes.split()) <= set(
                    (child.attributes.get("class") or "").split()
                )
                if (
                    child.tag == tag
                    and has_classes
                    and attributes.items() <= child.attributes.items()
                ):
                    matches.append(child)
                matches += child.all(tag, classes, **attributes)
        return matches

    def texts(self):
        if self.tag in ("script", "style"):
            return []
        return [
            text
            for child in self.children
            for text in (child.texts() if isinstance(child, Node) else [child])
        ]


class TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = self.current = Node("", [], None)
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attributes):
        self.current.children.append(Node(tag, attributes, self.current))
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.current = self.current.children[-1]

    def handle_endtag(self, tag):
        node = self.current
        while node and node.tag != tag:
            node = node.parent
        self.current = node.parent if node else self.current

    def handle_comment(self, data):
        self.current.children.append(Node("!", [], self.current))

    def handle_data(self, data):
        children = self.current.children
        children.append(
            children.pop() + data
            if children and isinstance(children[-1], str)
            else data
        )


def stripped_text(nodes, default=None):
    return "".join(text.strip() for text in nodes[0].texts()) if nodes else default


def whole_text(nodes, default=""):
    return "".join(nodes[0].texts()) if nodes else default


def inside(parents, tag):
    return [node for parent in parents for node in parent.all(tag)]


def parse_int_token(text, index):
    token = ((text or "").split() or [""])[index].replace(",", "")
    return int(token) if re.fullmatch("[0-9]+", token) else None


def parse_listing(html):
    """Yield (IMDb ID, title) for each listing entry."""
    for entry in TreeBuilder(html).root.all("li", "ipc-metadata-list-summary-item"):
        links = entry.all("a", "ipc-title-link-wrapper")
        href = links and links[0].attributes.get("href") or ""
        title = whole_text(entry.all("h3", "ipc-title__text"), "N/A").strip()
        yield href.partition("/title/")[2].partition("/")[0] or None, re.sub(
            r"\A[0-9]+\.\s*", "", title
        )


def _parse_date(nodes, date_format):
    try:
        return datetime.strptime(stripped_text(nodes, ""), date_format).date()
    except ValueError:
        return None


def _parse_count(nodes):
    text = stripped_text(nodes, "0")
    if re.fullmatch(r"[0-9]+(\.[0-9]+)?[KM]", text):
        return int(float(text[:-1]) * {"K": 1e3, "M": 1e6}[text[-1]])
    return int(text) if re.fullmatch("[0-9]+", text) else None


def _parse_legacy_review(block):
    vote_matches = re.findall(
        r"(\d+) out of (\d+) found this helpful",
        stripped_text(block.all("div", "actions text-muted"), ""),
    )
    helpful_votes, total_votes = map(int, vote_matches[0]) if vote_matches else (0, 0)
    return {
        "review_summary": stripped_text(block.all("a", "title"), "No summary"),
        "review_text": stripped_text(
            block.all("div", "text show-more__control"), "No content"
        ),
        "rating": stripped_text(
            inside(block.all("span", "rating-other-user-rating"), "span"), "No rating"
        ),
        "author": stripped_text(
            inside(block.all("span", "display-name-link"), "a"), "Unknown Author"
        ),
        "review_date": _parse_date(block.all("span", "review-date"), "%d %B %Y"),
        "helpful": helpful_votes,
        "not_helpful": total_votes - helpful_votes,
    }


def _parse_modern_review(block):
    return {
        "review_summary": stripped_text(
            block.all("h3", "ipc-title__text"), "No summary"
        ),
        "review_text": stripped_text(
            block.all("div", "ipc-html-content-inner-div"), "No content"
        ),
        "rating": stripped_text(
            block.all("span", "ipc-rating-star--rating"), "No rating"
        ),
        "author": stripped_text(
            block.all("a", **{"data-testid": "author-link"}), "Unknown Author"
        ),
        "review_date": _parse_date(block.all("li", "review-date"), "%b %d, %Y"),
        "helpful": _parse_count(block.all("span", "ipc-voting__label__count--up")),
        "not_helpful": _parse_count(
            block.all("span", "ipc-voting__label__count--down")
        ),
    }


def parse_review_page(html):
    """Return the review count stated on the page and a (layout, fields) pair for each review."""
    root = TreeBuilder(html).root
    total_candidates = [
        root.all("div", **{"data-testid": "tturv-total-reviews"}),
        inside(root.all("div", **{"class": "header"}), "span"),
    ]
    totals = [parse_int_token(whole_text(nodes), 0) for nodes in total_candidates]
    reviews = []
    for block in root.all("article", "user-review-item") or root.all(
        "div", "lister-item mode-detail imdb-user-review"
    ):
        is_legacy = block.tag == "div" or inside(
            block.all("span", "rating-other-user-rating"), "span"
        )
        reviews.append(
            ("legacy", _parse_legacy_review(block))
            if is_legacy
            else ("modern", _parse_modern_review(block))
        )
    return next((total for total in totals if total is not None), 0), reviews
