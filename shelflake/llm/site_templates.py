"""Extract the main text of web pages by removing boilerplate repeated across each site."""

from collections.abc import Collection, Iterable, Iterator
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from shelflake.llm.markup import IN_ARTICLE, IN_LINK, IN_MAIN, ParsedPage
from shelflake.llm.steps import ship_package, encode_utf8, checkpoint_step
from shelflake.llm.urls import url_host
from shelflake.operators.joins import lookup_join

_MENU_LINK_DENSITY = 0.7


class TemplateThreshold(NamedTuple):
    """Minimum number and share of a host's pages a subtree must appear on to count as template."""

    pages: int
    share: float

    def is_met(self) -> Column:
        """Return whether a subtree's ``pages`` out of ``host_pages`` meets both minimums."""
        return col("pages") >= greatest(lit(self.pages), self.share * col("host_pages"))


def detect_site_templates(
    pages: DataFrame,
    around_article: TemplateThreshold = TemplateThreshold(3, 0.3),
    in_article: TemplateThreshold = TemplateThreshold(8, 0.6),
) -> DataFrame:
    """Return, per ``host``, fingerprints of subtrees that recur ``around`` and ``inside`` articles.

    The threshold is stricter inside a page's marked article, since authors also repeat themselves.
    Pages are deduplicated by main text so that duplicated content is not mistaken for template.
    A host's list has at most ``1 / share`` times its average number of subtrees per page.
    """
    ship_package(pages.sparkSession)
    sources = pages.select(
        url_host(pages["url"]).alias("host"), encode_utf8(pages["html"]).alias("html")
    )
    distinct_pages = checkpoint_step(
        sources.filter(col("host") != "")
        .mapInArrow(_fingerprint, "host string, content long, subtrees array<long>")
        .groupBy("host", "content")
        .agg(F.min("subtrees").alias("subtrees"))
    )
    subtree_counts = (
        distinct_pages.select("host", explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min(around_article.pages, in_article.pages))
    )
    host_counts = distinct_pages.groupBy("host").agg(count("*").alias("host_pages"))
    return checkpoint_step(
        lookup_join(subtree_counts, host_counts, ["host"])
        .filter(around_article.is_met() | in_article.is_met())
        .groupBy("host")
        .agg(
            collect_list(when(around_article.is_met(), col("subtree"))).alias("around"),
            collect_list(when(in_article.is_met(), col("subtree"))).alias("inside"),
        )
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add or replace a ``text`` column with the main text of each page's ``html``.

    Subtrees in the host's template are removed; ``templates`` are detected from ``pages`` by
    default. Frequency cannot identify boilerplate that varies between pages or belongs to a small
    site, so elements marked up as menus, headers, footers, ads, forms or comments are also removed.
    If the page marks an article or main section, only that section is kept. Blocks are joined with
    newlines, with character references decoded and whitespace collapsed.

    Null and empty pages yield an empty text. A page without a host has no template. Duplicate rows
    are preserved. Unclosed tags and duplicate closing tags are tolerated.
    """
    ship_package(pages.sparkSession)
    templates = detect_site_templates(pages) if templates is None else templates

    @arrow_udf("string")
    def main_text(sources: pa.Array, around: pa.Array, inside: pa.Array) -> pa.Array:
        texts = (
            _main_text(
                _read(source), set(outer.as_py() or ()), set(inner.as_py() or ())
            )
            for source, outer, inner in zip(sources, around, inside)
        )
        return pa.array(texts, pa.string(), size=len(sources))

    host = url_host(col("url")).alias("host")
    keyed_pages = pages.drop("text").select(host, struct("*").alias("row"))
    text = main_text(encode_utf8(col("row.html")), "around", "inside")
    return keyed_pages.join(templates, "host", "left").select(
        "row.*", text.alias("text")
    )


def _read(source: pa.Scalar) -> ParsedPage:
    return ParsedPage(source.as_py().decode("utf-8-sig", errors="replace"))


def _fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        content_hashes, subtrees = [], []
        for page in map(_read, batch["html"]):
            pieces = (
                piece for piece, _ in _select_main_pieces(page, page.furniture) if piece
            )
            content_hashes.append(xxh3_64_intdigest("".join(pieces).encode()) >> 1)
            subtrees.append(sorted({subtree.fingerprint for subtree in page.subtrees}))
        columns = [
            batch["host"],
            pa.array(content_hashes),
            pa.array(subtrees, pa.list_(pa.int64())),
        ]
        yield pa.record_batch(columns, ["host", "content", "subtrees"])


def _main_text(
    page: ParsedPage, around: Collection[int], inside: Collection[int]
) -> str:
    template_ranges = [
        (start, end)
        for fingerprint, start, end, flags in page.subtrees
        if fingerprint in (inside if flags & (IN_ARTICLE | IN_MAIN) else around)
    ]
    pieces = _select_main_pieces(page, [*template_ranges, *page.furniture])
    blocks = (
        list(block)
        for is_boundary, block in groupby(pieces, lambda p: p[0] is None)
        if not is_boundary
    )
    texts = (
        "".join(piece for piece, _ in block) for block in blocks if not _is_menu(block)
    )
    return "\n".join(filter(None, (" ".join(text.split()) for text in texts)))


def _select_main_pieces(
    page: ParsedPage, excluded_ranges: Iterable[tuple[int, int]]
) -> list[tuple[str | None, int]]:
    """Return the pieces outside ``excluded_ranges``, preserving block boundaries.

    Uses the article if it still has text, falling back to the main section, then the whole page.
    """
    depth_deltas = [0] * (len(page.pieces) + 1)
    for start, end in excluded_ranges:
        depth_deltas[start] += 1
        depth_deltas[end] -= 1
    rows = zip(page.pieces, page.places, accumulate(depth_deltas))
    remaining = [
        (piece, flags) for piece, flags, depth in rows if piece is None or not depth
    ]
    for section in (IN_ARTICLE, IN_MAIN):
        if any(
            flags & section and piece and not piece.isspace()
            for piece, flags in remaining
        ):
            return [
                (piece, flags)
                for piece, flags in remaining
                if piece is None or flags & section
            ]
    return remaining


def _is_menu(block: list[tuple[str, int]]) -> bool:
    """Return whether a block is outside any article and consists mostly of links."""
    if block[0][1] & IN_ARTICLE:
        return False
    link_chars = sum(len(piece.strip()) for piece, flags in block if flags & IN_LINK)
    return link_chars > _MENU_LINK_DENSITY * sum(
        len(piece.strip(" \t\r\n|·»")) for piece, _ in block
    )
