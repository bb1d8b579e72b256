"""Infer each host's page template from equivalence classes (Arasu and Garcia-Molina, 2003).

Tokens whose occurrence counts match on every page of a host were most likely generated by the same
template fragment. Such a class is valid if its tags appear in a consistent order and nest properly
with those of other classes. The hierarchy of valid classes forms the template. The gaps between
their tags are slots, which hold page-specific text.
"""

import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    lower,
    map_from_entries,
    mode,
    nullif,
    posexplode,
    regexp_extract,
    row_number,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from milepost.llm.frames import materialize_with_row_ids
from milepost.llm.html_outline import Outline
from milepost.operators.joins import broadcast_if_small, join_summary
from milepost.sources.folders import materialize

MIN_SHARE = 0.2
MIN_TEXT_PAGES = 4

_MAX_VIOLATION_SHARE = 0.1
_PAGES_PER_BATCH = 256

Members = dict[str, dict[str, int]]


def extract_host(url_column: str = "url") -> Column:
    """Extract the lowercased host from a URL column, or null if the URL has no host."""
    host = regexp_extract(
        url_column, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
    )
    return nullif(lower(host), lit("")).alias("host")


def flat_map_pages(
    pages: DataFrame, func: Callable[..., Iterator[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's column values and return all the rows it yields.

    If present, the ``guide`` column holds per-host JSON and is decoded before the call.
    """
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = lru_cache(maxsize=256)(json.loads)
        for batch in batches:
            for offset in range(0, batch.num_rows, _PAGES_PER_BATCH):
                columns = batch.slice(offset, _PAGES_PER_BATCH).to_pydict()
                if "guide" in columns:
                    columns["guide"] = [
                        decode(guide or "{}") for guide in columns["guide"]
                    ]
                rows = [
                    row
                    for page_rows in map(func, *columns.values())
                    for row in page_rows
                ]
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return pages.mapInArrow(process_batches, schema)


def with_guides(pages: DataFrame, guides: DataFrame, how: str = "inner") -> DataFrame:
    """Join the per-host metadata in ``guides`` to each page as a JSON ``guide`` column.

    Guides are broadcast if they fit within the broadcast threshold. Otherwise a shuffle join is
    used, and adaptive query execution can split skewed hosts because no downstream step requires
    partitioning by host.
    """
    guide = to_json(struct(*guides.drop("host").columns)).alias("guide")
    materialized_guides = materialize(guides.select("host", guide), "guides")
    return pages.join(broadcast_if_small(materialized_guides), "host", how)


def page_outlines(pages: DataFrame) -> DataFrame:
    """Materialize the tokens and block sizes, but not the text, of each page that has a host."""

    def parse_page(host: str, html: str | None) -> Iterator[tuple]:
        page, first_positions = Outline(html or ""), {}
        is_first = [
            first_positions.setdefault(token, i) == i
            for i, token in enumerate(page.tokens)
        ]
        chars = [len(block.text) for block in page.blocks]
        yield host, page.tokens, is_first, chars, [
            block.link_chars for block in page.blocks
        ]

    outlines = flat_map_pages(
        pages.select(extract_host(), "html").where(col("host").isNotNull()),
        parse_page,
        "host string, tokens array<bigint>, is_first array<boolean>, "
        "chars array<int>, link_chars array<int>",
    )
    return materialize_with_row_ids(outlines, "page")


def deduce_templates(outlines: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Infer each host's template and return one row per template token.

    ``class_id`` identifies the token's equivalence class and ``parent_id`` the enclosing class.
    ``rank`` is a tag's position among the ``n_tags`` in its class, or null for static text. A class
    must occur on at least ``min_share`` of a host's pages, and on at least two. This also caps the
    template size at the host's mean page size divided by ``min_share``, regardless of page count.
    """
    classes = materialize(_equivalence_classes(outlines, min_share), "token-classes")

    def extract_nesting(host: str, tokens: list[int], guide: dict) -> Iterator[tuple]:
        parents, invalid_classes = infer_class_nesting(tokens, guide["members"])
        return (
            (host, child, parent, child in invalid_classes)
            for child, parent in parents.items()
        )

    member = struct("token", struct("class_id", "rank", "n_tags"))
    members = map_from_entries(collect_list(member)).alias("members")
    guides = classes.where(col("rank").isNotNull()).groupBy("host").agg(members)
    valid_classes = (
        flat_map_pages(
            with_guides(outlines, guides).select("host", "tokens", "guide"),
            extract_nesting,
            "host string, class_id bigint, parent_id bigint, is_broken boolean",
        )
        .groupBy("host", "class_id")
        .agg(
            mode("parent_id", deterministic=True).alias("parent_id"),
            avg(col("is_broken").cast("int")).alias("broken_share"),
        )
        .where(col("broken_share") <= _MAX_VIOLATION_SHARE)
    )
    return materialize(
        classes.join(valid_classes.drop("broken_share"), ["host", "class_id"]),
        "templates",
    )


def _equivalence_classes(outlines: DataFrame, min_share: float) -> DataFrame:
    """Return frequent tokens, with a signature of their occurrence vector as ``class_id``.

    The signature sums the page hash over all occurrences. A sum supports map-side aggregation, so
    the full vector, with one entry per page of the host, is never built. ``page_set`` adds each
    page hash only once, so it is equal for tokens that occur on the same set of pages.
    """
    is_tag = col("token") % 2 == 0
    token_stats = (
        outlines.select("host", "page", posexplode(arrays_zip("tokens", "is_first")))
        .groupBy("host", col("col.tokens").alias("token"))
        .agg(
            F.sum(F.hash("page")).alias("class_id"),
            F.sum(when(col("col.is_first"), F.hash("page"))).alias("page_set"),
            count("*").alias("n_occurrences"),
            count_if("col.is_first").alias("n_pages"),
            F.sum(when(col("col.is_first"), col("pos"))).alias("first_positions"),
        )
        .where(col("n_pages") >= when(is_tag, 2).otherwise(MIN_TEXT_PAGES))
    )
    host_page_counts = materialize(outlines.groupBy("host").count(), "host-sizes")
    class_window = Window.partitionBy("host", "class_id", is_tag)
    rank = row_number().over(class_window.orderBy("first_positions", "token")) - 1
    return (
        join_summary(token_stats, host_page_counts, ["host"], "count")
        .where(col("n_pages") >= min_share * col("count"))
        .withColumn("rank", when(is_tag, rank))
        .withColumn("n_tags", when(is_tag, count("*").over(class_window)))
        .drop("count", "first_positions")
    )


def infer_class_nesting(
    tokens: list[int], members: Members
) -> tuple[dict[int, int | None], set[int]]:
    """Return each class's parent on a page, and the classes that violate ordering or nesting."""
    parents = {}
    invalid_classes = set()
    expected_ranks = {}
    for token in tokens:
        member = members.get(str(token))
        if member is None or member["class_id"] in invalid_classes:
            continue
        class_id = member["class_id"]
        rank = member["rank"]
        parents.setdefault(class_id, next(reversed(expected_ranks), None))
        if rank != expected_ranks.get(class_id, 0):
            invalid_classes.add(class_id)
            expected_ranks.pop(class_id, None)
            continue
        # Open classes form a stack. Any class still open above this one is improperly nested.
        while rank and next(reversed(expected_ranks)) != class_id:
            invalid_classes.add(expected_ranks.popitem()[0])
        expected_ranks[class_id] = rank + 1
        if rank + 1 == member["n_tags"]:
            del expected_ranks[class_id]
    return parents, invalid_classes.union(expected_ranks)


def assign_slots(tokens: list[int], template: dict[str, int]) -> list[int]:
    """Return the slot of each text block, identified by the closest preceding template tag."""
    slots, slot = [], 0
    for token in tokens:
        if token % 2:
            slots.append(slot)
        elif str(token) in template:
            slot = token
    return slots


def describe_slots(outlines: DataFrame, templates: DataFrame) -> DataFrame:
    """Return each host's ``template`` token counts and the statistics of its ``slots``.

    For each slot, ``chars`` counts all characters, ``linked`` those in links and ``fixed`` those in
    template text. ``fresh`` counts non-link characters after deduplicating blocks, so rotating
    notices contribute little. ``page_sets`` identifies template tokens found on the same pages.
    """

    def describe_blocks(
        host: str, tokens: list[int], chars: list, link_chars: list, guide: dict
    ):
        text_tokens = [token for token in tokens if token % 2]
        is_fixed = [str(token) in guide["template"] for token in text_tokens]
        yield host, assign_slots(
            tokens, guide["template"]
        ), text_tokens, chars, link_chars, is_fixed

    template = map_from_entries(collect_list(struct("token", "n_occurrences")))
    guides = templates.groupBy("host").agg(template.alias("template"))
    fields = dict(
        slot="bigint", token="bigint", chars="int", linked="int", fixed="boolean"
    )
    schema = ", ".join(
        f"{name} array<{data_type}>" for name, data_type in fields.items()
    )
    pages = with_guides(outlines, guides).select(
        "host", "tokens", "chars", "link_chars", "guide"
    )
    slot_stats = struct(
        F.sum(col("count") * col("chars")).alias("chars"),
        F.sum(col("count") * col("linked")).alias("linked"),
        F.sum(col("count") * col("chars") * col("fixed").cast("int")).alias("fixed"),
        F.sum(col("chars") - col("linked")).alias("fresh"),
    )
    slots = (
        flat_map_pages(pages, describe_blocks, f"host string, {schema}")
        .select("host", inline(arrays_zip(*fields)))
        .groupBy("host", *fields)
        .count()
        .groupBy("host", "slot")
        .agg(slot_stats.alias("content"))
        .groupBy("host")
        .agg(map_from_entries(collect_list(struct("slot", "content"))).alias("slots"))
    )
    page_sets = map_from_entries(collect_list(struct("token", "page_set")))
    tokens = templates.groupBy("host").agg(
        template.alias("template"), page_sets.alias("page_sets")
    )
    return tokens.join(slots, "host")
