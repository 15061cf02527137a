"""Items of stored pages from many sites, each site with its own rules.

A rule names elements by selectors: tags, ``#id``, ``.class`` and ``:nth-child(n)``, joined by a space (anywhere below) or ``>``
(directly below).  Pages are parsed on the executors, an Arrow batch at a time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import squish
from ..session import ship_package

VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that end where the next one of their kind begins, unless one of these was opened in between.
OPEN_ENDED = {"li": {"ul", "ol", "menu"}, "p": {"div", "li", "td", "article", "section"}}
ADDRESSES = ("href", "src")
_STEP = re.compile(r"([\w-]+|\*)?((?:[#.][\w-]+|:nth-child\(\d+\))*)")
_CONDITION = re.compile(r"([#.]|:nth-child\()([\w-]+)")


@dataclass(frozen=True)
class Element:
    """Where a field's value stands: the text of the first element that ``selector`` names, or one of its attributes."""

    selector: str
    attribute: str | None = None


@dataclass(frozen=True)
class SiteRule:
    """Each element that ``items`` names is an item.  Its ``fields`` are looked for inside it, ``page_fields`` on the whole page;
    a plain string is a constant."""

    items: str
    fields: Mapping[str, Element | str]
    page_fields: Mapping[str, Element | str] = field(default_factory=dict)


class _Selector:
    """Matches elements from the top down.  A state holds the steps that end at an element, and those that end there or above, as
    bits; so an element costs the same at any depth."""

    def __init__(self, text: str):
        self.steps, child = [], False
        for part in re.findall(r">|[^\s>]+", text):
            if part == ">":
                child = True
                continue
            step = _STEP.fullmatch(part)
            if not step:
                raise ValueError(f"not a selector: {text}")
            self.steps.append((child, step[1] if step[1] != "*" else None, _CONDITION.findall(step[2])))
            child = False
        if not self.steps or child:
            raise ValueError(f"not a selector: {text}")

    def below(self, state: tuple[int, int], tag: str, attributes: Mapping[str, str | None], place: int) -> tuple[int, int]:
        values = {"#": [attributes.get("id")], ".": (attributes.get("class") or "").split(), ":nth-child(": [str(place)]}
        here = 0
        for k, (child, wanted, conditions) in enumerate(self.steps):
            before = state[0] if child else state[1]
            if before >> k & 1 and wanted in (None, tag) and all(value in values[kind] for kind, value in conditions):
                here |= 2 << k
        return here, state[1] | here

    def found(self, state: tuple[int, int]) -> bool:
        return bool(state[0] >> len(self.steps) & 1)


START = (1, 1)


class _Search:
    """Values of ``fields`` below one element: a state per field for each open element, and the texts being read."""

    def __init__(self, fields: Mapping[str, Element | str], selectors: Mapping[str, _Selector]):
        self.fields, self.selectors = fields, selectors
        self.values = {name: value if isinstance(value, str) else None for name, value in fields.items()}
        self.found: set[str] = set()
        self.reading: dict[str, tuple[int, list[str]]] = {}
        self.states = [{name: START for name in selectors}]

    def open(self, tag: str, attributes: Mapping[str, str | None], place: int) -> None:
        self.states.append({n: s.below(self.states[-1][n], tag, attributes, place) for n, s in self.selectors.items()})
        for name, selector in self.selectors.items():
            if name not in self.found and selector.found(self.states[-1][name]):
                self.found.add(name)
                wanted = self.fields[name].attribute
                if wanted:
                    self.values[name] = attributes.get(wanted)
                else:
                    self.reading[name] = (len(self.states), [])

    def text(self, data: str) -> None:
        for _, parts in self.reading.values():
            parts.append(data)

    def close(self) -> None:
        for name in [n for n, (depth, _) in self.reading.items() if depth == len(self.states)]:
            self.values[name] = "".join(self.reading.pop(name)[1])
        self.states.pop()


class _PageParser(HTMLParser):
    def __init__(self, rule: SiteRule):
        super().__init__(convert_charrefs=True)
        self.rule = rule
        self.selectors = [{n: _Selector(e.selector) for n, e in fields.items() if isinstance(e, Element)} for fields in (rule.fields, rule.page_fields)]
        self.item_selector = _Selector(rule.items)
        self.page = _Search(rule.page_fields, self.selectors[1])
        self.items: list[_Search] = []
        self.open_items: list[tuple[int, _Search]] = []
        self.tags, self.children, self.states = [], [0], [START]
        self.n_open: Counter[str] = Counter()

    def _searches(self) -> Iterator[_Search]:
        yield self.page
        yield from (search for _, search in self.open_items)

    def _close_to(self, depth: int) -> None:
        while len(self.tags) > depth:
            if self.open_items and self.open_items[-1][0] == len(self.tags):
                self.open_items.pop()
            for search in self._searches():
                search.close()
            self.n_open[self.tags[-1]] -= 1
            for stack in (self.tags, self.children, self.states):
                stack.pop()

    def _innermost(self, tag: str, within: set[str] | frozenset[str] = frozenset()) -> int | None:
        if not self.n_open[tag]:
            return None
        for depth in range(len(self.tags) - 1, -1, -1):
            if self.tags[depth] == tag:
                return depth
            if self.tags[depth] in within:
                return None
        return None

    def handle_starttag(self, tag, attrs):
        if tag in OPEN_ENDED:
            unclosed = self._innermost(tag, OPEN_ENDED[tag])
            if unclosed is not None:
                self._close_to(unclosed)
        self.children[-1] += 1
        place, attributes = self.children[-1], dict(reversed(attrs))
        for search in self._searches():
            search.open(tag, attributes, place)
        self.states.append(self.item_selector.below(self.states[-1], tag, attributes, place))
        self.tags.append(tag)
        self.n_open[tag] += 1
        self.children.append(0)
        if self.item_selector.found(self.states[-1]):
            self.items.append(_Search(self.rule.fields, self.selectors[0]))
            self.open_items.append((len(self.tags), self.items[-1]))
        if tag in VOID_TAGS:
            self._close_to(len(self.tags) - 1)

    def handle_endtag(self, tag):
        depth = self._innermost(tag)
        if depth is not None:
            self._close_to(depth)

    def handle_data(self, data):
        if not self.tags or self.tags[-1] not in ("script", "style"):
            for search in self._searches():
                search.text(data)

    def close(self):
        super().close()
        self._close_to(0)


def page_items(url: str | None, html: str, rule: SiteRule) -> list[dict[str, str | None]]:
    """The items of a page in order, each with all fields of ``rule``; absent ones are null, addresses are made absolute."""
    parser = _PageParser(rule)
    parser.feed(html)
    parser.close()

    def value(fields: Mapping[str, Element | str], name: str, text: str | None) -> str | None:
        source = fields[name]
        if text is None or isinstance(source, str) or source.attribute not in ADDRESSES:
            return text
        try:
            return urljoin(url or "", text)
        except ValueError:
            return None

    shared = {name: value(rule.page_fields, name, text) for name, text in parser.page.values.items()}
    return [shared | {name: value(rule.fields, name, text) for name, text in item.values.items()} for item in parser.items]


def extract_items(pages: DataFrame, rules: Mapping[str, SiteRule], other_sites: SiteRule | None = None) -> DataFrame:
    """``page_id, position`` and a text column per field for each item of ``pages`` (``page_id, url, html``).

    ``rules`` are keyed by host and hold for its subdomains too; the longest fitting host counts.  Pages of other hosts, or without
    one, follow ``other_sites`` or give no rows, as do pages without markup.  A field that a page's rule lacks is null.
    """
    ship_package(pages.sparkSession)
    rules = {host.lower(): rule for host, rule in rules.items()}
    every = [*rules.values(), *([other_sites] if other_sites else [])]
    names = list(dict.fromkeys(name for rule in every for name in (*rule.page_fields, *rule.fields)))

    def rule_of(host: str | None) -> SiteRule | None:
        labels = (host or "").lower().split(".")
        return next((rules[h] for h in (".".join(labels[i:]) for i in range(len(labels))) if h in rules), other_sites)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in (page for i in range(batch.num_rows) for page in batch.slice(i, 1).to_pylist()):
                rule = rule_of(page["host"])
                items = page_items(page["url"], page["html"], rule) if rule else []
                columns = [pa.array([page["page_id"]] * len(items), pa.int64()), pa.array(range(1, len(items) + 1), pa.int32())]
                columns += [pa.array([item.get(name) for item in items], pa.string()) for name in names]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "position", *names])

    source = pages.filter("html IS NOT NULL").select(
        F.col("page_id").cast("long"), "url", F.try_parse_url("url", F.lit("HOST")).alias("host"), "html")
    found = source.mapInArrow(read, "page_id long, position int" + "".join(f", `{n}` string" for n in names))
    return found.select("page_id", "position", *(squish(F.col(f"`{n}`")).alias(n) for n in names))
