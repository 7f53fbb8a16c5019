"""The elements and texts of one HTML page, as flat lists in page order."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import xxhash

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>", re.DOTALL)
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]++))", re.IGNORECASE)

# Elements without content, and those whose content is no markup.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title xmp".split())

# Elements that stand on lines of their own.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead "
    "tr ul".split())

# An open element of the first kind ends where one of the second starts, up to the third.
_ENDS_BEFORE = (
    (frozenset(["p"]), BLOCKS - {"caption", "legend", "tbody", "tfoot", "thead", "tr", "body", "head", "html"},
     frozenset("article body button div li main section table td th".split())),
    (frozenset(["li"]), frozenset(["li"]), frozenset("menu ol ul".split())),
    (frozenset(["dd", "dt"]), frozenset(["dd", "dt"]), frozenset(["dl"])),
    (frozenset(["td", "th"]), frozenset("tbody td tfoot th thead tr".split()), frozenset(["table"])),
    (frozenset(["tr"]), frozenset("tbody tfoot thead tr".split()), frozenset(["table"])),
    (frozenset(["option"]), frozenset("optgroup option".split()), frozenset(["select"])),
    (frozenset(["head"]), frozenset(["body"]), frozenset(["html"])),
)


@dataclass
class Page:
    """Elements are numbered in page order, so a parent comes before its children; 0 is the page."""

    names: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [0])
    # Values of the class, id and role attributes, such as ``share-price``.
    labels: list[frozenset[str]] = field(default_factory=lambda: [frozenset()])
    # A hash of each element's name, labels, texts and children.
    hashes: list[int] = field(default_factory=lambda: [0])
    # Texts with their element; None stands for the edge of a block.
    texts: list[tuple[int, str | None]] = field(default_factory=list)


def _labels(attributes: str) -> frozenset[str]:
    return frozenset(word for match in _ATTRIBUTE.finditer(attributes) for value in match.groups()[1:] if value
                     for word in value.lower().split())


def read_page(html: str) -> Page:
    """Read a page as leniently as a browser: missing and stray end tags are mended."""
    page, open_elements = Page(), [0]
    content: list[list[bytes]] = [[]]

    def close(depth: int) -> None:
        while len(open_elements) > depth:
            element = open_elements.pop()
            digest = xxhash.xxh3_64(b"\0".join(content.pop()))
            page.hashes[element] = digest.intdigest() - 2**63
            if content:
                content[-1].append(b"<" + digest.digest())
            if page.names[element] in BLOCKS:
                page.texts.append((open_elements[-1] if open_elements else 0, None))

    def add_text(text: str) -> None:
        if text:
            text = unescape(text)
            page.texts.append((open_elements[-1], text))
            words = " ".join(text.split())
            if words:
                content[-1].append(words.encode("utf-8", "replace"))

    def find_open(names: frozenset[str], up_to: frozenset[str]) -> int:
        for depth in range(len(open_elements) - 1, 0, -1):
            name = page.names[open_elements[depth]]
            if name in names:
                return depth
            if name in up_to:
                break
        return 0

    at = 0
    while (found := _MARKUP.search(html, at)) is not None:
        add_text(html[at:found.start()])
        at = found.end()
        if not found["name"]:
            continue
        name = found["name"].lower()
        if found["end"]:
            depth = find_open(frozenset([name]), frozenset())
            if depth:
                close(depth)
            continue
        for ending, starting, up_to in _ENDS_BEFORE:
            if name in starting and (depth := find_open(ending, up_to)):
                close(depth)
        labels = _labels(found["attributes"])
        if name in BLOCKS or name == "br":
            page.texts.append((open_elements[-1], None if name in BLOCKS else " "))
        elif name in ("td", "th"):
            page.texts.append((open_elements[-1], " "))
        if name in VOID:
            continue
        page.names.append(name)
        page.parents.append(open_elements[-1])
        page.labels.append(labels)
        page.hashes.append(0)
        open_elements.append(len(page.names) - 1)
        content.append([" ".join([name, *sorted(labels)]).encode("utf-8", "replace")])
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*+>", re.IGNORECASE).search(html, at)
            content[-1].append(html[at:end.start() if end else len(html)].encode("utf-8", "replace"))
            at = end.end() if end else len(html)
            close(len(open_elements) - 1)
    add_text(html[at:])
    close(0)
    return page
