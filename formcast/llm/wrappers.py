"""Extract the main text of web pages using wrapper induction.

Each page is aligned with an exemplar page from the same host, which assigns every text block a slot ID that is
consistent across the host. Per-host frequency counts then identify the template: constant blocks, and slots that only
rotate through a few texts. The counts also show which DOM region contains the most variable text. Menus and reader
comments vary too, so only the variable slots of that region are treated as content.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    flatten,
    inline,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from formcast.llm.batches import split_batches, iter_slices
from formcast.llm.dom import (
    HEADING_TAGS,
    PROSE_TAGS,
    Node,
    TextRun,
    Shape,
    match_trees,
    parse_page,
)
from formcast.llm.frames import join_lookup, map_batches, stored, with_struct_fields
from formcast.llm.words import as_strings
from formcast.operators.keyed import prepare_lookup_join

_BLOCK_TYPE = pa.struct(
    {
        "key": pa.int64(),
        "slot": pa.int64(),
        "region": pa.int32(),
        "text": pa.string(),
        "prose_chars": pa.int32(),
        "is_title": pa.bool_(),
        "is_repeat": pa.bool_(),
    }
)
_REGION_TYPE = pa.struct(
    {
        "slot": pa.int64(),
        "parent": pa.int32(),
        "start": pa.int32(),
        "stop": pa.int32(),
        "prose_chars": pa.int32(),
        "is_marked": pa.bool_(),
    }
)
_ALIGNED_PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "host": pa.string(),
        "blocks": pa.list_(_BLOCK_TYPE),
        "regions": pa.list_(_REGION_TYPE),
    }
)
_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_EMPTY_SHAPE: Shape = ("", "", ())
_MARKED_BONUS = 4
_COMMON_SHARE = 0.1
_CONTINUATION_SHARE = 0.3


@dataclass(frozen=True)
class WrapperSettings:
    """Template detection settings.

    A block is part of the template if it appears on at least ``constant_share`` of its host's distinct pages and on
    at least ``min_pages`` pages. An entire slot, excluding headings, is part of the template if at least
    ``rotating_share`` of its blocks contain text that appears on ``min_pages`` or more pages.

    With ``use_hints``, semantic markup is also used: elements marked as navigation, footers, ads, comments and so on
    are excluded, and a region marked as an article is preferred and extracted in full.
    """

    constant_share: float = 0.8
    rotating_share: float = 0.8
    min_pages: int = 3
    use_hints: bool = True


def extract_main_text(
    pages_df: DataFrame, settings: WrapperSettings = WrapperSettings()
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` for each page, dropping all other columns.

    ``text`` holds the content blocks of the full ``html``, joined by spaces. Character references are decoded and
    whitespace within a block is collapsed. Null or empty ``html``, or a page without content, yields an empty string.
    A page whose ``url`` is null or has no host, or that is the only page on its host, has no template and is scored
    on its own text. Duplicate rows are preserved in the output but count once towards the template. Ties between
    regions are resolved in favor of the first.
    """
    host = nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))
    pages_df = pages_df.select(
        col("page_id").cast("long"),
        "url",
        when(col("html") != "", host).alias("host"),
        "html",
    )
    exemplars_df = _select_exemplars(pages_df, settings)
    joined_df = join_lookup(pages_df, exemplars_df, "host", octet_length("exemplar"))
    aligned_df = stored(
        map_batches(
            joined_df,
            lambda batches: _align_pages(batches, settings.use_hints),
            _ALIGNED_PAGE_SCHEMA,
        ),
        "aligned-pages",
    )

    wrappers_df = stored(
        exemplars_df.drop("exemplar").join(
            _induce_wrappers(aligned_df, settings), "host", "left"
        ),
        "wrappers",
    )
    return _apply_wrappers(
        join_lookup(
            aligned_df,
            wrappers_df,
            "host",
            F.expr("8 * size(template) + 16 * size(leanings)"),
        )
    )


def _select_exemplars(pages_df: DataFrame, settings: WrapperSettings) -> DataFrame:
    """Return each host's page count (``uses``) and the full DOM shape of its exemplar page.

    The exemplar is the page with the lowest hash, so candidates are reduced within each partition before the shuffle.
    """

    def serialize_shapes(html: pa.Array) -> pa.Array:
        documents = (
            document
            for row_slice in iter_slices(html)
            for document in as_strings(html[row_slice])
        )
        shapes = (
            parse_page(document, settings.use_hints).shape for document in documents
        )
        return pa.array([json.dumps(shape) for shape in shapes], pa.string())

    by_host = pages_df.filter("host IS NOT NULL").groupBy("host")
    exemplars_df = by_host.agg(
        count("*").alias("uses"), F.expr("min_by(html, xxhash64(html)) AS html")
    )
    return stored(
        exemplars_df.select(
            "host",
            "uses",
            arrow_udf(serialize_shapes, "string")("html").alias("exemplar"),
        ),
        "exemplars",
    )


def _as_shape(listed: list) -> Shape:
    return listed[0], listed[1], tuple(map(_as_shape, listed[2]))


def _align_pages(
    batches: Iterator[pa.RecordBatch], use_hints: bool
) -> Iterator[pa.RecordBatch]:
    match_cache = {}
    for batch in split_batches(batches, "html"):
        serialized_shapes = batch["exemplar"].to_pylist()
        shapes = {
            shape_json: (
                _as_shape(json.loads(shape_json)) if shape_json else _EMPTY_SHAPE
            )
            for shape_json in set(serialized_shapes)
        }
        trees = (parse_page(html, use_hints) for html in as_strings(batch["html"]))
        pages = [
            _AlignedPage(tree, shapes[shape_json], match_cache, use_hints)
            for tree, shape_json in zip(trees, serialized_shapes)
        ]
        aligned_columns = [page.blocks for page in pages], [
            page.regions for page in pages
        ]
        yield pa.record_batch(
            [batch["page_id"], batch["url"], batch["host"], *aligned_columns],
            _ALIGNED_PAGE_SCHEMA,
        )


def _slot_names(shape: Shape, matches: dict[int, int]) -> list[str]:
    """Return a slot name for each child.

    Matched children use their index in the exemplar. Unmatched children use their tag plus their names or, if they
    have none, their ordinal among unmatched, unnamed siblings with the same tag.
    """
    slot_names, tag_counts = [], Counter()
    for index, (tag, names, _) in enumerate(shape[2]):
        if index in matches:
            slot_names.append(str(matches[index]))
        elif names:
            slot_names.append(f"{tag} {names}")
        else:
            tag_counts[tag] += 1
            slot_names.append(f"{tag}#{tag_counts[tag]}")
    return slot_names


class _ChildSpan(NamedTuple):
    """A child node's block range, its prose character count, and whether it is a generic container (``div``)."""

    start: int
    stop: int
    prose: int
    is_box: bool


def _extend_region(region: dict, spans: list[_ChildSpan]) -> None:
    """Extend a region with the child spans of another element.

    If ``div`` children contain nearly all prose apart from a title, they are treated as its paragraphs.
    """
    prose_chars = sum(span.prose for span in spans)
    paragraphs = [span for span in spans if not span.is_box]
    if (
        not region["is_marked"]
        and 4 * sum(span.prose for span in paragraphs[1:]) > prose_chars
    ):
        spans = paragraphs
    region.setdefault("start", spans[0].start if spans else 0)
    region.update(
        stop=spans[-1].stop if spans else 0,
        prose_chars=max(prose_chars, region["prose_chars"]),
    )


class _AlignedPage:
    """A page's text blocks in document order, keyed by slot and text, and the regions that contain them.

    A region is a layout element, weighted by its own prose length. It spans its descendant blocks, excluding ``div``
    containers before its first paragraph and after its last. Repeated elements, such as the sections of an article,
    are merged into one region with the maximum weight. A region marked as an article spans all of its blocks and has
    no nested regions.
    """

    def __init__(self, tree: Node, exemplar: Shape, match_cache: dict, use_hints: bool):
        self.blocks, self.regions = [], []
        self._known = match_cache
        self._use_hints = use_hints
        self._region_of_slot = {}
        self._keys = set()
        self._visit(tree, exemplar, 0, None, False)

    def _visit(
        self,
        node: Node,
        exemplar: Shape,
        slot: int,
        region: int | None,
        in_article: bool,
    ) -> int:
        """Add the blocks under ``node`` and return the prose length they contribute to the enclosing region."""
        is_marked = self._use_hints and node.tag == "article" and not in_article
        is_layout = node.tag not in PROSE_TAGS and (
            bool(node.shape[2]) or node.tag == "td"
        )
        opens_region = region is None or is_marked or is_layout and not in_article
        if opens_region:
            parent, new_region = region, len(self.regions)
            region = (
                new_region
                if is_marked
                else self._region_of_slot.setdefault(slot, new_region)
            )
            if region == new_region:
                self.regions.append(
                    {
                        "slot": slot,
                        "parent": parent,
                        "prose_chars": 0,
                        "is_marked": is_marked,
                    }
                )
        in_article |= is_marked

        spans = []
        matches = (
            match_trees(node.shape, exemplar, self._known)[1] if node.shape[2] else {}
        )
        slot_names = _slot_names(node.shape, matches) if node.shape[2] else []
        for child in node.children:
            start = len(self.blocks)
            if isinstance(child, TextRun):
                prose_chars = self._add_block(child, node.tag, slot, region, in_article)
            else:
                match_index = matches.get(child.place)
                slot_name = slot_names[child.place]
                exemplar_child = (
                    _EMPTY_SHAPE if match_index is None else exemplar[2][match_index]
                )
                prose_chars = self._visit(
                    child,
                    exemplar_child,
                    xxh3_64_intdigest(slot_name.encode(), slot) >> 1,
                    region,
                    in_article,
                )
            spans.append(
                _ChildSpan(
                    start,
                    len(self.blocks),
                    prose_chars,
                    isinstance(child, Node) and child.tag == "div",
                )
            )
        if opens_region:
            _extend_region(self.regions[region], spans)
        return 0 if opens_region else sum(span.prose for span in spans)

    def _add_block(
        self, run: TextRun, tag: str, slot: int, region: int, in_article: bool
    ) -> int:
        """Add a text run as a block and return its prose length.

        Outside an article, a run that is mostly links and is neither a paragraph nor a heading is skipped as a menu.
        """
        prose_chars = len(run.text) - run.link_chars
        if (
            prose_chars < run.link_chars
            and not in_article
            and tag != "p"
            and tag not in HEADING_TAGS
        ):
            return 0
        key = xxh3_64_intdigest(run.text.encode(), slot) >> 1
        rotation_slot = None if tag in HEADING_TAGS else slot
        self.blocks.append(
            (
                key,
                rotation_slot,
                region,
                run.text,
                prose_chars,
                tag == "h1",
                key in self._keys,
            )
        )
        self._keys.add(key)
        return prose_chars


def _induce_wrappers(aligned_df: DataFrame, settings: WrapperSettings) -> DataFrame:
    """Return each host's ``template`` (block keys and slots) and ``leanings`` (score offsets for common regions).

    A region's offset is its variable prose length minus its constant prose length, averaged per page. Both columns
    are bounded by a multiple of the average page size, regardless of how many pages the host has.
    """
    blocks_expr = """transform(filter(blocks, it -> NOT it.is_repeat), it -> struct(
        regions[it.region].slot AS region, it.slot AS slot, it.key AS key, it.prose_chars AS prose_chars)) AS blocks"""
    pages_df = aligned_df.filter("host IS NOT NULL AND size(blocks) > 0").selectExpr(
        "host", blocks_expr, "regions"
    )
    pages_df = stored(pages_df.distinct(), "distinct-pages")
    page_counts_df = prepare_lookup_join(
        pages_df.groupBy("host").agg(count("*").alias("host_pages"))
    )
    agg_exprs = [count("*").alias("pages"), F.sum("prose_chars").alias("chars")]

    is_constant = f"key IS NOT NULL AND pages >= host_pages * {settings.constant_share}"
    is_rotating = f"""slot IS NOT NULL AND sum(pages) >= {_COMMON_SHARE} * max(host_pages)
        AND sum(if(key IS NULL, 0, pages)) >= {settings.rotating_share} * sum(pages)"""
    blocks_df = (
        pages_df.select("host", inline("blocks"))
        .groupBy("host", "region", "slot", "key")
        .agg(*agg_exprs)
    )
    # Collapse each slot's non-recurring texts (nearly all of a host's texts) into a single row with a null key.
    recurring_key = when(col("pages") >= settings.min_pages, col("key")).alias("key")
    blocks_df = blocks_df.groupBy("host", "region", "slot", recurring_key)
    blocks_df = blocks_df.agg(
        F.sum("pages").alias("pages"), F.sum("chars").alias("chars")
    )
    # Repartition first: reusing the join's partitioning for the aggregation would stop AQE from splitting a skewed host.
    slots_df = (
        blocks_df.join(page_counts_df, "host")
        .repartition("key")
        .groupBy("host", "region", "slot")
    )
    slots_df = slots_df.agg(
        F.expr(
            f"if({is_rotating}, array(slot), collect_list(if({is_constant}, key, NULL))) AS fixed"
        ),
        F.expr(
            f"if({is_rotating}, sum(chars), sum(if({is_constant}, chars, 0))) AS fixed_chars"
        ),
    )
    template_df = slots_df.groupBy("host", "region").agg(
        flatten(collect_list("fixed")).alias("fixed"),
        F.sum("fixed_chars").alias("fixed_chars"),
    )

    regions_df = pages_df.select("host", inline("regions")).groupBy(
        "host", col("slot").alias("region")
    )
    regions_df = regions_df.agg(*agg_exprs, F.max("is_marked").alias("marked")).join(
        template_df, ["host", "region"], "left"
    )
    common_regions_df = regions_df.join(page_counts_df, "host").filter(
        col("pages") >= col("host_pages") * _COMMON_SHARE
    )
    scored_regions_df = common_regions_df.withColumn(
        "leaning", F.expr("(chars - 2 * coalesce(fixed_chars, 0)) / pages")
    )
    # Mostly constant articles are near-duplicates of one text rather than boilerplate, so keep them intact.
    return scored_regions_df.groupBy("host").agg(
        F.expr(
            "flatten(collect_list(if(marked AND leaning < 0, NULL, fixed))) AS template"
        ),
        F.expr(
            "map_from_entries(collect_list(struct(region, if(marked, abs(leaning), leaning)))) AS leanings"
        ),
    )


def _apply_wrappers(pages_df: DataFrame) -> DataFrame:
    """Extract the non-template blocks of each page's highest-scoring region.

    Unless the region is marked as an article, also include its title, its lead, and any continuation regions that
    score high enough: its child regions, and sibling regions under the same title.
    """
    score_expr = f"(it.prose_chars + nvl(try_element_at(leanings, it.slot), 0)) * if(it.is_marked, {_MARKED_BONUS}, 1)"
    column_exprs = {
        "varying": """filter(transform(blocks, (block, place) -> struct(place, block)),
            it -> (array_contains(template, it.block.key) OR array_contains(template, it.block.slot)) IS NOT TRUE)""",
        "scored": f"""transform(regions, (it, number) -> struct({score_expr} AS score, it.is_marked AS is_marked,
            -number AS earliness, it.parent AS parent, it.start AS start, it.stop AS stop))""",
        "best": "array_max(scored)",
        "title": """if(best.is_marked, NULL,
            try_element_at(filter(varying, it -> it.block.is_title AND it.place < best.stop), -1))""",
        "spans": f"""filter(scored, it -> it = best OR NOT best.is_marked AND it.start > nvl(title.place, best.start)
            AND it.score >= {_CONTINUATION_SHARE} * best.score
            AND (it.parent = -best.earliness OR it.parent = best.parent AND title.place < best.start))""",
    }
    for name, expr in column_exprs.items():
        pages_df = with_struct_fields(pages_df, struct(F.expr(expr).alias(name)))
    content_expr = """filter(varying, it -> exists(spans, span -> it.place >= span.start AND it.place < span.stop)
        OR it.place >= title.place AND it.place < best.start AND it.block.region = title.block.region)"""
    return pages_df.selectExpr(
        "page_id", "url", f"array_join({content_expr}.block.text, ' ') AS text"
    )
