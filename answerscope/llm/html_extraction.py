"""The main text of web pages, without what a site repeats around it.

Every element of a page is hashed with all it holds, and the hashes are counted per host. An
element found on many different pages of its host belongs to the site's template and is removed.
Elements that say what they are (menus, footers, adverts, comments) go even where each page has its own.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerscope.llm.page_elements import Page, read_page
from answerscope.llm.storage import read_table, small_side, stored
from answerscope.llm.url_filters import url_host

# An element that so many different pages of a host hold belongs to its template.
MIN_TEMPLATE_PAGES = 5

# Elements that are never main text.
BOILERPLATE = frozenset(
    "aside button canvas datalist dialog footer form head iframe menu nav noscript object script select style svg template "
    "textarea title xmp".split())

# Words of class, id and role attributes that mark adverts, and those that mark menus, notices and reader comments.
ADVERT_LABELS = frozenset("ad ads advert advertisement adverts promo sponsor sponsored".split())
BOILERPLATE_LABELS = ADVERT_LABELS | frozenset(
    "banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer gdpr menu "
    "modal nav navbar navigation newsletter notice notices popup related search share sharing sidebar skip social subscribe "
    "widget".split())
# Words that say nothing about the content, as in ``comment-list``.
NEUTRAL_LABELS = frozenset(
    "area bar block body box button buttons container content group header inner item items links list main outer panel "
    "section slot thread top bottom left right wrap wrapper".split())

# Running text: a passage or licence line that many articles quote is no template.
PROSE = frozenset("a b blockquote code em h1 h2 h3 h4 h5 h6 i li ol p pre span strong table tbody td th tr u ul".split())
PARAGRAPHS = frozenset("blockquote code h1 h2 h3 h4 h5 h6 p pre".split())
MAIN = frozenset(["article", "main"])


def _in_main(page: Page) -> list[bool]:
    inside = [False] * len(page.names)
    for i in range(1, len(inside)):
        inside[i] = inside[page.parents[i]] or page.names[i] in MAIN
    return inside


def _is_labelled(page: Page, element: int, in_main: bool) -> bool:
    """Whether a label marks the element as boilerplate.

    Around an article one word is enough. Inside, the label as a whole has to say so, since ``share-price`` and
    ``related-work`` are content, and a paragraph goes only as an advert.
    """
    marks = ADVERT_LABELS if in_main and page.names[element] in PARAGRAPHS else BOILERPLATE_LABELS
    for label in page.labels[element]:
        words = {word for word in re.split(r"[^a-z]+", label) if word}
        if words & marks and (not in_main or words <= marks | NEUTRAL_LABELS):
            return True
    return False


def _is_boilerplate(page: Page, element: int, in_main: bool) -> bool:
    name = page.names[element]
    if name in MAIN or name in ("html", "body"):
        return name in MAIN and any(re.search(r"\bcomments?\b", label) for label in page.labels[element])
    return name in BOILERPLATE or (name == "header" and not in_main) or _is_labelled(page, element, in_main)


def template_candidates(page: Page) -> set[int]:
    """Hashes of the elements that may be template: not the article itself nor its running text."""
    around = set()
    for i in range(len(page.names) - 1, 0, -1):
        if page.names[i] in MAIN or i in around:
            around.add(page.parents[i])
    in_main = _in_main(page)
    return {page.hashes[i] for i in range(1, len(page.names))
            if i not in around and page.names[i] not in MAIN and page.names[i] not in ("html", "body", "head")
            and not (in_main[i] and page.names[i] in PROSE)}


def main_text(page: Page, template: frozenset[int] | set[int] = frozenset()) -> str:
    """The blocks of the page's articles, or of the whole page without any, joined by empty lines."""
    in_main = _in_main(page)
    candidates = template_candidates(page) & template if template else template
    removed = [False] * len(page.names)
    for i in range(1, len(removed)):
        removed[i] = (removed[page.parents[i]] or _is_boilerplate(page, i, in_main[i])
                      or (page.hashes[i] in candidates and not (in_main[i] and page.names[i] in PROSE | MAIN)))
    has_main = any(page.names[i] in MAIN and not removed[i] for i in range(len(removed)))
    blocks: list[list[str]] = [[]]
    for element, text in page.texts:
        if text is None:
            blocks.append([])
        elif not removed[element] and (in_main[element] or not has_main):
            blocks[-1].append(text)
    joined = (" ".join("".join(block).split()) for block in blocks)
    return "\n\n".join(block for block in joined if block)


def page_templates(pages: DataFrame, min_pages: int = MIN_TEMPLATE_PAGES) -> DataFrame:
    """``(host, source, template)``: hashes of the elements that a page shares with others of its host.

    ``pages`` has ``(host, source, html)``, where ``source`` is equal for equal ``html``. Copies of a page
    count once. Pages without such elements are left out.
    """
    def rows(batches):
        for batch in batches:
            read = [read_page(html or "") for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("host"), batch.column("source"), pa.array([page.hashes[0] for page in read], pa.int64()),
                 pa.array([list(template_candidates(page)) for page in read], pa.list_(pa.int64()))],
                names=["host", "source", "page", "elements"])

    found = stored(pages.select("host", "source", "html")
                   .mapInArrow(rows, "host string, source long, page long, elements array<long>")
                   .dropDuplicates(["host", "source"]), "page_elements")
    recurring = stored(found.dropDuplicates(["host", "page"]).select("host", F.explode("elements").alias("element"))
                       .groupBy("host", "element").agg(F.count(F.lit(1)).alias("n"))
                       .where(F.col("n") >= min_pages).select("host", "element"), "site_templates")
    return stored(found.select("host", "source", F.explode("elements").alias("element"))
                  .join(small_side(recurring), ["host", "element"])
                  .groupBy("host", "source").agg(F.collect_list("element").alias("template")), "page_templates")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for each row of ``pages`` (page_id, url, html).

    Character references are decoded, white space within a block becomes one space, and blocks are
    joined by an empty line. A null or empty page has an empty text. Pages whose URL names no host
    share one template. Repeated rows are treated alike; other columns are ignored.
    """
    def rows(batches):
        for batch in batches:
            texts = [main_text(read_page(html or ""), set(template or ())) for html, template in zip(
                batch.column("html").to_pylist(), batch.column("template").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(text) for text in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    pages = pages.select("page_id", "url", F.col("html").cast("string"), url_host("url").alias("host")).withColumn(
        "source", F.xxhash64("html"))
    return (pages.join(page_templates(pages), ["host", "source"], "left").select("page_id", "url", "html", "template")
            .mapInArrow(rows, f"page_id {kind}, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of the whole ``pages`` table."""
    return extract_main_text(read_table(spark, root, "pages"))
