"""Extract the main text of web pages using the slots of each host's template.

Template boilerplate is removed first. The remaining slots with the most prose across the host are
treated as the article body, unless they belong to a repeated record such as a comment. The article
is their enclosing element that occurs once per page.
"""

import json
from collections import Counter
from collections.abc import Callable
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import encode_utf8
from tillbook.llm.frames import materialize_lookup, pack_rows, unpack_rows
from tillbook.llm.markup import HEADING_TAGS, TextBlock, Element, parse_page
from tillbook.llm.page_templates import (
    extract_host,
    layout_key,
    page_tokens,
    infer_template_parts,
    templates_by_layout,
)
from tillbook.operators.joins import skew_join

_PROSE_TAGS = HEADING_TAGS | {"p"}
# Tags that appear within an article but are never the article container.
_CONTENT_TAGS = _PROSE_TAGS | set(
    "blockquote dd dl dt figcaption figure li ol pre section table tbody thead tr ul".split()
)
# A slot's score is multiplied by this factor near the headline and divided by it in a repeated record.
_PLACE_FACTOR = 8
# A slot is treated as a menu if at most this fraction of its characters is outside links.
_MENU_PROSE_RATIO = 0.25


class Layout(NamedTuple):
    """Template data used for extraction: boilerplate tokens, whether each tag repeats, and each slot's prose per page."""

    fixed: set[int]
    repeats: dict[int, bool]
    prose: dict[int, float]

    @classmethod
    def parse(cls, template_json: str | None) -> "Layout":
        template = (
            json.loads(template_json) if template_json else {"classes": [], "slots": []}
        )
        return cls(
            {
                token
                for token_class in template["classes"]
                for token in token_class["texts"]
            },
            {
                tag: token_class["repeats"]
                for token_class in template["classes"]
                for tag in token_class["tags"]
            },
            {slot["path"]: slot["prose"] for slot in template["slots"]},
        )


def _nearest_containers(
    elements: list[Element], is_container: Callable[[Element], bool]
) -> dict[Element, Element]:
    """Map each element to its nearest container, which may be itself. The root always counts as a container."""
    nearest = {}
    for element in elements:
        nearest[element] = (
            element
            if not element.parent or is_container(element)
            else nearest[element.parent]
        )
    return nearest


def _drop_menu_blocks(blocks: list[TextBlock]) -> list[TextBlock]:
    prose_margin = Counter()
    for block in blocks:
        prose_margin[block.element.path] += block.prose - _MENU_PROSE_RATIO * len(
            block.text
        )
    return [
        block
        for block in blocks
        if prose_margin[block.element.path] > 0 or block.element.tag in _PROSE_TAGS
    ]


def _find_headline(
    blocks: list[TextBlock], content: list[TextBlock], layout: Layout
) -> TextBlock | None:
    """Return the first h1 in ``content``, falling back to one (e.g. in a header) that varies across the template's pages."""
    varying = (
        block
        for block in blocks
        if block.element.path in layout.prose and block.token not in layout.fixed
    )
    return next(
        (block for block in chain(content, varying) if block.element.tag == "h1"), None
    )


def extract_article_text(html: str, layout: Layout) -> str:
    """Extract a page's article text, one line per block. Slots missing from the layout use page-level statistics."""
    elements, blocks = parse_page(html)
    content = _drop_menu_blocks(
        [
            block
            for block in blocks
            if not block.element.is_furniture and block.token not in layout.fixed
        ]
    )
    if not content:
        return ""
    headline = _find_headline(blocks, content, layout)
    headline_ancestors = (
        set(headline.element.lineage()) - {elements[0]} if headline else set()
    )
    path_counts = Counter(element.path for element in elements)

    def is_unique(element: Element) -> bool:
        return element in headline_ancestors or not layout.repeats.get(
            element.path, path_counts[element.path] > 1
        )

    articles = _nearest_containers(elements, lambda element: element.tag == "article")
    containers = _nearest_containers(
        elements, lambda element: element.tag not in _CONTENT_TAGS
    )
    unique_containers = _nearest_containers(
        elements,
        lambda element: element.tag not in _CONTENT_TAGS and is_unique(element),
    )

    prose_by_slot = Counter()
    prose_by_container = Counter()
    for block in content:
        prose_by_slot[containers[block.element].path, block.element.path] += block.prose
    for (container_path, slot_path), prose in prose_by_slot.items():
        prose_by_container[container_path] += layout.prose.get(slot_path, prose)

    def score_block(block: TextBlock) -> tuple[float, int]:
        container = containers[block.element]
        article = articles[block.element]
        is_main_content = (
            container in headline_ancestors or article.parent and is_unique(article)
        )
        factor = (
            _PLACE_FACTOR
            if is_main_content
            else 1 if is_unique(container) else 1 / _PLACE_FACTOR
        )
        return prose_by_container[container.path] * factor, block.prose

    body = max(
        (block for block in content if block is not headline),
        key=score_block,
        default=headline,
    )
    region = (
        articles[body.element]
        if articles[body.element].parent
        else unique_containers[body.element]
    )
    nearest_region = _nearest_containers(elements, lambda element: element is region)
    # Include a headline above the region, and the lead text after it if the headline and region share an ancestor.
    common_ancestor = next(
        (element for element in region.lineage() if element in headline_ancestors), None
    )
    lead_range = range(headline.position, body.position) if common_ancestor else ()
    selected = {
        block
        for block in content
        if nearest_region[block.element] is region or block.position in lead_range
    } | {headline}
    return "\n".join(block.text for block in blocks if block in selected)


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add a ``text`` column to ``pages`` (url, html) containing the article without markup or boilerplate.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    ``templates`` are inferred from the pages if not provided. A page with no host, or whose host has too few
    distinct pages, is extracted using only its own structure. Ties between slots go to the first one.

    A null page or one without an article yields an empty string. Duplicate pages each keep their row and text,
    and empty input produces an empty result. Other columns are preserved, but an existing ``text`` is replaced.
    """
    tokens = page_tokens(pages)
    layout_templates = templates_by_layout(
        tokens, infer_template_parts(tokens) if templates is None else templates
    )
    layouts = materialize_lookup(
        layout_templates.select(
            "host", "layout", F.to_json(F.struct("classes", "slots")).alias("template")
        )
    )

    # Re-parse each page for its layout key to avoid a shuffle join with the materialized tokens.
    @F.arrow_udf("long")
    def compute_layout_key(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [
                layout_key(parse_page(html.as_py().decode(errors="replace")))
                for html in htmls
            ],
            pa.int64(),
        )

    @F.arrow_udf("string")
    def extract(htmls: pa.Array, template_jsons: pa.Array) -> pa.Array:
        layout_cache, texts = {}, []
        for html, template in zip(
            htmls, map(pa.StringScalar.as_py, template_jsons.cast(pa.string()))
        ):
            layout = layout_cache.get(template) or layout_cache.setdefault(
                template, Layout.parse(template)
            )
            texts.append(
                extract_article_text(html.as_py().decode(errors="replace"), layout)
            )
        return pa.array(texts, pa.string())

    joined = skew_join(
        pack_rows(
            pages,
            host=extract_host("url"),
            layout=compute_layout_key(encode_utf8("html")),
        ),
        layouts,
        ["host", "layout"],
    )
    return unpack_rows(
        joined.withColumn("text", extract(encode_utf8("row.html"), "template")), "text"
    )
