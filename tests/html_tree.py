"""Slow reference parser for search result pages that builds a full DOM tree with html.parser."""

import re
from html.parser import HTMLParser

VOID_TAGS = {"br", "img", "meta", "link", "input", "hr"}


class Node:
    def __init__(self, tag, classes, parent):
        self.tag = tag
        self.classes = classes
        self.parent = parent
        self.children = []

    def descendants(self):
        for node in self.children:
            if isinstance(node, Node):
                yield node
                yield from node.descendants()

    def text(self):
        return "".join(
            node.text() if isinstance(node, Node) else node for node in self.children
        )

    def is_within(self, tag):
        return bool(self.parent) and (
            self.parent.tag == tag or self.parent.is_within(tag)
        )

    def is_container(self):
        return self.tag == "div" and "list-container" in self.classes


class TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = self.open = Node(None, [], None)
        # "--!>" also closes a comment in the HTML standard, but not in every HTMLParser version.
        self.feed((html or "").replace("--!>", "-->"))
        self.close()

    def handle_starttag(self, tag, attrs):
        node = Node(tag, (dict(attrs).get("class") or "").split(), self.open)
        self.open.children.append(node)
        if tag not in VOID_TAGS:
            self.open = node

    def handle_endtag(self, tag):
        node = self.open
        while node and node.tag != tag:
            node = node.parent
        if node:
            self.open = node.parent

    def handle_data(self, data):
        self.open.children.append(data)


def _extract_fields(listing):
    descendants = list(listing.descendants())

    def find_text(predicate):
        return next(
            (node.text().strip() or None for node in descendants if predicate(node)),
            None,
        )

    return {
        "name": find_text(lambda node: "posting-title__position" in node.classes),
        "company": find_text(lambda node: "posting-title__company" in node.classes),
        "technology": find_text(
            lambda node: node.tag == "a" and node.is_within("posting-item-tag")
        ),
        "location": find_text(lambda node: "tw-text-ellipsis" in node.classes),
        "salary": find_text(
            lambda node: (node.parent.tag, node.tag) == ("posting-item-tags", "span")
        ),
    }


def listings(html):
    """Return the fields of each listing, or None if the page has no list container."""
    nodes = list(TreeBuilder(html).root.descendants())
    if not any(node.is_container() for node in nodes):
        return None
    return [
        _extract_fields(node)
        for node in nodes
        if node.tag == "a" and node.parent.is_container()
    ]


def salary(text):
    match = re.fullmatch(
        r"(\d{1,15})(?:–(\d{1,15}))?([A-Z]{3})", "".join((text or "").split())
    )
    values = (
        (int(match[1]), int(match[2] or match[1]), match[3]) if match else (None,) * 3
    )
    return dict(zip(("salary_low", "salary_high", "salary_currency"), values))
