"""Listing-page extraction against a small tree-walking reference parser."""

from __future__ import annotations

from html.parser import HTMLParser

import duckdb
import pytest
from fourfold.sources.feed_files import read_feed_csv, write_feed_csv

VOID = {"br", "img", "meta", "input", "hr", "link"}


class Node:
    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.parent, self.children = tag, dict(attrs), parent, []


class Tree(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("root", [], None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        node = Node(tag, attrs, self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_endtag(self, tag):
        n = self.cur
        while n is not None and n.tag != tag:
            n = n.parent
        if n is not None and n.parent is not None:
            self.cur = n.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def walk(node):
    for c in node.children:
        if isinstance(c, Node):
            yield c
            yield from walk(c)


def kids(node, tag, **attrs):
    return [c for c in node.children if isinstance(c, Node) and c.tag == tag
            and all(c.attrs.get(k) == v for k, v in attrs.items())]


def descendants(node, tag, **attrs):
    return [c for c in walk(node) if c.tag == tag and all(c.attrs.get(k) == v for k, v in attrs.items())]


def reference_extract(html):
    t = Tree()
    t.feed(html)
    lists = [n for n in walk(t.root) if n.attrs.get("id") == "J_goodsList"]
    if not lists:
        return False, []
    items = [li for ul in kids(lists[0], "ul") for li in kids(ul, "li")]
    out = []
    for pos, li in enumerate(items, 1):
        tags = [i for d in descendants(li, "div", **{"class": "p-price"})
                for s in kids(d, "strong") for i in kids(s, "i")]
        ems = [em for d in descendants(li, "div", **{"class": "p-name p-name-type-2"})
               for a in kids(d, "a") for em in kids(a, "em")]
        sku = tags[0].attrs.get("data-price") if tags else None
        price_text = "".join(c for c in tags[0].children if isinstance(c, str)) if tags else ""
        texts = [c for c in ems[0].children if isinstance(c, str) and c] if ems else []
        try:
            price = float(price_text)
        except ValueError:
            price = None
        if sku and price is not None and len(texts) >= 2:
            out.append((pos, sku, texts[1], price))
    return True, out, len(items)


def test_landed_csv_round_trip(spark, scratch):
    # Made-up records with commas, quotes, line breaks and edge spaces.
    rows = [(1, 1, "7", ' a, "b"\nc ', 100.0), (1, 2, "8", "plain", 59.9), (2, 1, "9", "x", 1e7)]
    df = spark.createDataFrame(rows, "page_id long, position int, sku string, title string, price double")
    write_feed_csv(df, f"{scratch}/watched")
    back = sorted((r["sku"], r["title"], r["price"]) for r in read_feed_csv(spark, f"{scratch}/watched").collect())
    assert back == sorted((r[2], r[3], r[4]) for r in rows)
