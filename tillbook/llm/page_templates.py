"""Infer each host's page template from token equivalence classes (Arasu and Garcia-Molina, 2003).

A token is a tag or text block qualified by its DOM path. Its occurrence vector holds its count on each
of the host's pages. Tokens with the same vector come from the same part of the template and form an
equivalence class. The template consists of the classes that are frequent, ordered and nested. Any other
text inside their elements is data that fills the template's slots.

Occurrence vectors are never materialised. Each is represented by a sum of hashes, so any number of pages
per host can be combined with a partial aggregation. Extraction also avoids collecting a host's full template:
class hierarchies are built per page set, and each page receives only the classes for its own layout.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillbook.llm.alignment import longest_increasing_subsequence
from tillbook.llm.batches import annotate_text
from tillbook.llm.frames import materialize_lookup
from tillbook.llm.markup import Page, parse_page, token_hash
from tillbook.operators.joins import skew_join
from tillbook.storage.scratch import materialise

# Minimum number of pages a class must appear on, regardless of the host's total page count.
MIN_PAGES = 5

_OCCURRENCES_SCHEMA = """
    content long,
    layout long,
    tokens array<struct<token: long, parent: long, is_text: boolean, position: int, times: int, prose: long>>
"""
_TEMPLATE_SCHEMA = """
    classes array<struct<id: long, parent: long, pages: long, repeats: boolean, tags: array<long>, texts: array<long>>>,
    slots array<struct<path: long, prose: double>>
"""


def extract_host(url_col: str) -> Column:
    """Return the URL's lowercase host, or an empty string if it has none."""
    host = F.regexp_extract(
        F.trim(url_col),
        r"^(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)",
        1,
    )
    return F.coalesce(F.lower(host), F.lit(""))


def layout_key(page: Page) -> int:
    """Return a hash of the page's distinct tag paths."""
    return token_hash(str(sorted({element.path for element in page.elements})))


def _extract_token_occurrences(html: bytes) -> tuple[int, int, list[tuple]]:
    """Return a page's content hash (excluding boilerplate), layout key and distinct tokens."""
    page = parse_page(html.decode(errors="replace"))
    tokens: dict[int, list] = {}
    for element in page.elements if page.blocks else ():
        parent = element.parent and element.parent.path
        tokens.setdefault(
            element.path, [element.path, parent, False, element.position, 0, 0]
        )[4] += 1
    for block in page.blocks:
        entry = tokens.setdefault(
            block.token, [block.token, block.element.path, True, block.position, 0, 0]
        )
        entry[4] += 1
        entry[5] += block.prose
        tokens[block.element.path][5] += block.prose
    content = "\n".join(
        block.text for block in page.blocks if not block.element.is_furniture
    )
    return token_hash(content), layout_key(page), list(map(tuple, tokens.values()))


def page_tokens(pages: DataFrame) -> DataFrame:
    """Parse and materialise the pages that have a host, returning one row per distinct token per page."""
    keyed = pages.select(
        extract_host("url").alias("host"),
        F.xxhash64("html").alias("page"),
        F.col("html").alias("text"),
    )
    parsed = materialise(
        annotate_text(
            keyed.where("host != ''"), _extract_token_occurrences, _OCCURRENCES_SCHEMA
        ).drop("text")
    )
    return parsed.select("host", "page", "content", "layout", F.inline("tokens"))


def _find_out_of_order_tokens(tokens: DataFrame, classes: DataFrame) -> DataFrame:
    """Return (host, id, strays), where ``strays`` lists the tokens that break a class's usual order on any page."""

    def find_out_of_order(occurrences: list[dict]) -> list[int]:
        in_order = set(
            longest_increasing_subsequence([token["position"] for token in occurrences])
        )
        return [
            token["token"]
            for index, token in enumerate(occurrences)
            if index not in in_order
        ]

    @F.arrow_udf("array<long>")
    def find_out_of_order_udf(pages: pa.Array) -> pa.Array:
        return pa.array(
            [find_out_of_order(occurrences.as_py()) for occurrences in pages],
            pa.list_(pa.int64()),
        )

    members = materialize_lookup(
        classes.selectExpr("host", "id", "posexplode(tokens.token) AS (rank, token)")
    )
    by_page = skew_join(tokens, members, ["host", "token"], "inner").groupBy(
        "host", "page", "id"
    )
    positions = by_page.agg(
        F.expr("sort_array(collect_set(struct(rank, position, token))) AS found")
    )
    unordered_pages = positions.where("found.position != sort_array(found.position)")
    out_of_order = unordered_pages.select(
        "host", "id", F.explode_outer(find_out_of_order_udf("found")).alias("token")
    )
    return out_of_order.groupBy("host", "id").agg(
        F.collect_set("token").alias("strays")
    )


def equivalence_classes(tokens: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Return host, page_set (a hash), pages, times (total occurrences per token) and tokens for each frequent class.

    Tokens shared only by duplicates of one page are excluded, since they cannot be distinguished from its data.
    Classes without a tag are dropped because they cannot be part of a template. ``strays`` lists the tokens that
    break the class's order on any page, and is null if there are none.
    """
    vectors = tokens.groupBy("host", "token", "parent", "is_text").agg(
        F.expr("sum(hash(page)) AS page_set"),
        F.expr("sum(hash(page, times)) AS vector"),
        F.expr("count(*) AS pages"),
        F.expr("sum(times) AS times"),
        F.expr("sum(prose) AS prose"),
        F.expr("avg(position) AS mean_position"),
        F.expr("min(content) < max(content) AS is_shared"),
    )
    frequent = vectors.where(f"is_shared AND pages >= {min_pages}")
    member = F.struct("mean_position", "token", "parent", "is_text", "prose")
    by_vector = frequent.groupBy("host", "page_set", "vector", "pages", "times")
    classes = by_vector.agg(F.sort_array(F.collect_list(member)).alias("tokens")).drop(
        "vector"
    )
    has_tag = F.array_contains("tokens.is_text", False)
    classes_with_tags = materialise(
        classes.where(has_tag).selectExpr("*", "tokens[0].token AS id")
    )
    return skew_join(
        classes_with_tags,
        _find_out_of_order_tokens(tokens, classes_with_tags),
        ["host", "id"],
    ).drop("id")


def _split_into_ordered_classes(
    tokens: list[dict], out_of_order: set[int]
) -> list[list[dict]]:
    """Split a class into subclasses whose token order is consistent across all its pages.

    An out-of-order tag is grouped with its first out-of-order text token, which it always precedes,
    so a notice whose position varies remains part of the template.
    """
    in_order, subclasses_by_tag = [], {}
    for token in tokens:
        if token["token"] not in out_of_order:
            in_order.append(token)
        elif not token["is_text"]:
            subclasses_by_tag[token["token"]] = [token]
        elif len(subclasses_by_tag.get(token["parent"], ())) == 1:
            subclasses_by_tag[token["parent"]].append(token)
    return [
        subclass for subclass in (in_order, *subclasses_by_tag.values()) if subclass
    ]


def _build_class_hierarchy(classes: list[dict]) -> dict:
    """Return the valid classes linked to their parents, and the mean remaining prose per page for each slot.

    A valid class has at least one tag, and its text tokens must be nested inside its own tags. This excludes
    text that merely co-occurs on the same pages, such as a sentence quoted by many articles.
    """
    tags = {
        token["token"]: token
        for eq_class in classes
        for token in eq_class["tokens"]
        if not token["is_text"]
    }
    ordered = [
        (eq_class, subclass)
        for eq_class in classes
        for subclass in _split_into_ordered_classes(
            eq_class["tokens"], set(eq_class["strays"] or ())
        )
    ]
    class_id_by_token = {
        token["token"]: tokens[0]["token"] for _, tokens in ordered for token in tokens
    }

    def iter_ancestor_class_ids(token: dict) -> Iterator[int]:
        while token := tags.get(token["parent"]):
            if token["token"] in class_id_by_token:
                yield class_id_by_token[token["token"]]

    valid_classes = []
    prose = {path: token["prose"] for path, token in tags.items()}
    for eq_class, tokens in ordered:
        class_id = tokens[0]["token"]
        texts = [
            token
            for token in tokens
            if token["is_text"] and class_id in iter_ancestor_class_ids(token)
        ]
        for text in texts:
            prose[text["parent"]] -= text["prose"]
        if class_tags := [token for token in tokens if not token["is_text"]]:
            valid_classes.append(
                {
                    "id": class_id,
                    "parent": next(iter_ancestor_class_ids(class_tags[0]), None),
                    "pages": eq_class["pages"],
                    "repeats": eq_class["times"] > eq_class["pages"],
                    "tags": [token["token"] for token in class_tags],
                    "texts": [token["token"] for token in texts],
                }
            )
    slots = [
        (path, prose[path] / eq_class["pages"])
        for eq_class in valid_classes
        for path in eq_class["tags"]
        if prose[path] > 0
    ]
    return {"classes": valid_classes, "slots": slots}


def _build_hierarchies_by_group(classes: DataFrame, *group_cols: str) -> DataFrame:
    """Group classes by host and ``group_cols``, and return (host, classes, slots) for each group."""
    schema = StructType.fromDDL(_TEMPLATE_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def build_hierarchy_udf(groups: pa.Array) -> pa.Array:
        return pa.array(
            [_build_class_hierarchy(group.as_py()) for group in groups], arrow_type
        )

    grouped = classes.groupBy("host", *group_cols)
    aggregated = grouped.agg(
        F.expr(
            "sort_array(collect_list(struct(tokens, pages, times, strays))) AS classes"
        )
    )
    return aggregated.select(
        "host", build_hierarchy_udf("classes").alias("template")
    ).select("host", "template.*")


def infer_templates(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Return (host, classes, slots) for each host in ``pages`` (url, html) that has enough distinct pages."""
    return _build_hierarchies_by_group(
        equivalence_classes(page_tokens(pages), min_pages)
    )


def infer_template_parts(tokens: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Infer templates split into one row per page set. No row has more tokens than any one of its pages.

    Tags between a text token and a tag of its class occur on exactly the same pages, so each part has enough
    information to separate template text from data. Only references to parents in other parts are omitted.
    """
    return _build_hierarchies_by_group(
        equivalence_classes(tokens, min_pages), "page_set"
    )


def templates_by_layout(tokens: DataFrame, templates: DataFrame) -> DataFrame:
    """Join full or partial templates to each layout's tags, returning (host, layout, classes, slots)."""
    templates = materialise(templates)
    tags = (
        tokens.where("NOT is_text")
        .selectExpr("host", "layout", "token AS path")
        .distinct()
    )
    classes = templates.selectExpr("host", "explode(classes) AS class").withColumn(
        "id", F.col("class.id")
    )
    members = classes.selectExpr("host", "id", "explode(class.tags) AS path")
    layout_class_ids = (
        skew_join(tags, members, ["host", "path"], "inner")
        .select("host", "layout", "id")
        .distinct()
    )
    slots = templates.selectExpr("host", "explode(slots) AS slot").withColumn(
        "path", F.col("slot.path")
    )
    layout_classes = skew_join(layout_class_ids, classes, ["host", "id"], "inner")
    classes_and_slots = layout_classes.unionByName(
        skew_join(tags, slots, ["host", "path"], "inner"), allowMissingColumns=True
    )
    return classes_and_slots.groupBy("host", "layout").agg(
        F.collect_list("class").alias("classes"), F.collect_list("slot").alias("slots")
    )
