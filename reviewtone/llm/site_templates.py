"""Extract the main text of web pages by removing site templates.

Every subtree of every page is hashed, the hashes are counted per host, and subtrees that recur on many of a host's
pages are removed. This requires no site-specific rules. Frequency counts miss boilerplate that differs on every
page, such as reader comments, and do not work for single-page hosts, so markup hints handle those cases.

Pages are parsed twice, for counting and for extraction, which is cheaper than storing or shuffling the parsed trees.
"""

from bisect import bisect_left
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import accumulate, compress

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    inline,
    lit,
    lower,
    map_from_entries,
    nullif,
    octet_length,
    regexp_extract,
    size,
    sqrt,
    struct,
)

from reviewtone.llm.html_tree import Element, Page, Role
from reviewtone.llm.tasks import map_chunks
from reviewtone.llm.workspace import write_persistent_table, workspace
from reviewtone.operators.skew import salted_join

# Broadcast the templates table up to this size. Above it, use a salted join.
MAX_BROADCAST_BYTES = 32 * 2**20

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"


@dataclass(frozen=True)
class TemplateRule:
    """Template thresholds: a subtree must occur on at least ``min_pages`` and ``min_share`` of its host's pages.

    Inside an element marked as the article, the count must also be statistically significant: it has to exceed
    that share by the square root of the host's page count, which is at least two standard deviations.

    Sites also rotate teasers or adverts through one layout slot. If subtrees that meet ``min_pages`` and
    ``rotating_share`` account for ``slot_share`` of a slot's occurrences, they are also part of the template.
    Article slots mostly contain unique text, so frequently quoted lines are retained.
    """

    min_pages: int = 3
    min_share: float = 0.5
    rotating_share: float = 0.002
    slot_share: float = 0.7


def extract_main_text(
    pages: DataFrame,
    rule: TemplateRule = TemplateRule(),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Extract the article text from each row of ``pages(page_id, url, html)``.

    Returns ``page_id``, ``url``, ``text``, ``n_chars`` and ``template_blocks``, the number of template blocks
    removed. Blocks are trimmed, have whitespace collapsed, and are joined in document order with a blank line.
    Null, empty or textless HTML produces empty text, malformed markup is parsed on a best-effort basis, and long
    pages are not truncated. Pages without a host have no template. Null ids and duplicate rows are preserved, and
    empty input returns an empty DataFrame.
    """
    templates = find_templates(pages, rule)
    pages_with_host = _with_host(pages)
    estimated_bytes = (
        templates.agg(F.sum(64 + octet_length("host") + 16 * size("template"))).first()[
            0
        ]
        or 0
    )
    if estimated_bytes <= max_broadcast_bytes:
        joined_df = pages_with_host.join(broadcast(templates), "host", "left")
    else:
        joined_df = salted_join(pages_with_host, templates, "host", "left", "page_id")

    def extract_chunk(chunk: pa.RecordBatch) -> list:
        templates_by_host: dict[str | None, dict[int, bool]] = {}
        results = []
        for row_index, (host, html) in enumerate(
            zip(chunk["host"].to_pylist(), chunk["html"].to_pylist())
        ):
            if host not in templates_by_host:
                templates_by_host[host] = dict(
                    chunk["template"][row_index].as_py() or ()
                )
            results.append(extract_page_text(Page(html), templates_by_host[host]))
        texts, template_block_counts = zip(*results)
        return [
            chunk["page_id"],
            chunk["url"],
            texts,
            [len(text) for text in texts],
            template_block_counts,
        ]

    schema = "page_id bigint, url string, text string, n_chars bigint, template_blocks bigint"
    return map_chunks(joined_df, extract_chunk, schema, sized_by="html")


def find_templates(pages: DataFrame, rule: TemplateRule = TemplateRule()) -> DataFrame:
    """Return ``host`` and ``template`` for each host with a detected template.

    ``template`` maps each subtree digest to whether it should also be removed inside articles. Pages are
    deduplicated by article text first, so that a frequently copied article is not mistaken for the site template.
    """

    def hash_subtrees(chunk: pa.RecordBatch) -> list:
        article_hashes, subtrees = [], []
        for page in map(Page, chunk["html"].to_pylist()):
            article_hashes.append(
                xxhash.xxh3_128_digest(extract_page_text(page, {})[0].encode())
            )
            subtrees.append(
                list(
                    {
                        element.digest: element.slot
                        for element in reversed(page.elements)
                    }.items()
                )
            )
        return [chunk["host"], article_hashes, subtrees]

    valid_pages = _with_host(pages).select("host", "html").dropna()
    schema = "host string, article binary, subtrees array<struct<digest: bigint, slot: bigint>>"
    hashed_pages = map_chunks(valid_pages, hash_subtrees, schema, sized_by="html")
    with workspace(pages.sparkSession, "page-subtrees") as ws:
        unique_pages = ws.table(
            hashed_pages.groupBy("host", "article").agg(
                F.min("subtrees").alias("subtrees")
            )
        )
        page_counts = unique_pages.groupBy("host").agg(F.count("*").alias("pages"))
        subtrees = unique_pages.select("host", inline("subtrees"))
        slots = ws.table(
            subtrees.groupBy("host", "slot")
            .agg(F.count("*").alias("fillings"))
            .join(page_counts, "host")
        )
        counts_df = subtrees.groupBy("host", "digest").agg(
            F.count("*").alias("count"), F.min("slot").alias("slot")
        )
        count, total = col("count"), col("pages")
        # Rows per host are bounded by the mean subtrees per page divided by the share, regardless of page count.
        frequent = ws.table(counts_df.filter(count >= rule.min_pages)).join(
            slots, ["host", "slot"]
        )
        frequent = ws.table(
            frequent.filter(count >= min(rule.min_share, rule.rotating_share) * total)
        )
        rotates = F.sum(count).over(
            Window.partitionBy("host", "slot")
        ) >= rule.slot_share * col("fillings")
        recurring = frequent.withColumn("rotates", rotates).filter(
            col("rotates") | (count >= rule.min_share * total)
        )
        is_significant = count >= rule.min_share * total + sqrt(total)
        template = map_from_entries(collect_list(struct("digest", is_significant)))
        return write_persistent_table(
            recurring.groupBy("host").agg(template.alias("template")), "site-templates"
        )


def extract_page_text(page: Page, template: Mapping[int, bool]) -> tuple[str, int]:
    """Return the page text without template and boilerplate blocks, and the number of template blocks removed."""
    all_blocks = _Selection(page, [True] * len(page.blocks))
    in_article = _mark_covered_blocks(page, all_blocks.marked_article())

    def is_template(element: Element) -> bool:
        return element.digest in template and (
            template[element.digest] or not in_article[element.first]
        )

    def is_boilerplate(element: Element) -> bool:
        has_hint = element.role is Role.FURNITURE or (
            element.role is Role.HEADER and not in_article[element.first]
        )
        return has_hint and not all_blocks.wraps_article(element)

    in_template = _mark_covered_blocks(page, filter(is_template, page.elements))
    content = all_blocks.without(in_template).without(
        _mark_covered_blocks(page, filter(is_boilerplate, page.elements))
    )
    if not (roots := content.marked_article()):
        content = content.without(
            [
                2 * link_chars >= len(block)
                for block, link_chars in zip(page.blocks, page.linked)
            ]
        )
        roots = list(filter(content.wraps_article, page.elements))[:1]
    return "\n\n".join(content.blocks_of(roots)), sum(in_template)


class _Selection:
    """A subset of a page's blocks, with prefix sums for constant-time lookups of a subtree's text length."""

    def __init__(self, page: Page, mask: list[bool]):
        self._page, self._flags = page, mask
        self._before = [
            0,
            *accumulate(
                len(block) * selected for block, selected in zip(page.blocks, mask)
            ),
        ]
        self._headlines = sorted(
            e.first for e in page.elements if e.tag == "h1" and mask[e.first]
        )

    def without(self, drop_mask: list[bool]) -> "_Selection":
        if not any(drop_mask):
            return self
        return _Selection(
            self._page,
            [selected and not drop for selected, drop in zip(self._flags, drop_mask)],
        )

    def wraps_article(self, element: Element) -> bool:
        """Return whether an element contains a headline and most of the text, regardless of its tag or role."""
        has_most_text = (
            2 * self._size(element) > self._before[-1]
            and element.stop - element.first > 1
        )
        return has_most_text and self._has_headline(element)

    def marked_article(self) -> list[Element]:
        """Return the article elements, falling back to main regions. Prefer those with a headline and skip teasers."""
        for role in (Role.ARTICLE, Role.MAIN):
            matches = [
                element
                for element in self._page.elements
                if element.role is role and self._size(element)
            ]
            titled = list(filter(self._has_headline, matches))
            if titled or (
                matches
                and (
                    role is Role.MAIN
                    or 4 * sum(map(self._size, matches)) >= self._before[-1]
                )
            ):
                return titled or matches
        return []

    def blocks_of(self, roots: list[Element]) -> Iterable[str]:
        """Return the selected blocks inside ``roots``, or all selected blocks if ``roots`` is empty.

        If no root contains a headline, the closest preceding headline is included.
        """
        include_mask = (
            _mark_covered_blocks(self._page, roots) if roots else list(self._flags)
        )
        n_preceding_headlines = (
            bisect_left(self._headlines, roots[0].first) if roots else 0
        )
        if n_preceding_headlines and not any(map(self._has_headline, roots)):
            include_mask[self._headlines[n_preceding_headlines - 1]] = True
        return compress(
            self._page.blocks,
            (
                selected and include
                for selected, include in zip(self._flags, include_mask)
            ),
        )

    def _has_headline(self, element: Element) -> bool:
        return bisect_left(self._headlines, element.first) < bisect_left(
            self._headlines, element.stop
        )

    def _size(self, element: Element) -> int:
        return self._before[element.stop] - self._before[element.first]


def _mark_covered_blocks(page: Page, elements: Iterable[Element]) -> list[bool]:
    """Return a mask of the blocks inside any of ``elements``. Runs in linear time regardless of nesting."""
    depth_deltas = [0] * (len(page.blocks) + 1)
    for element in elements:
        depth_deltas[element.first] += 1
        depth_deltas[element.stop] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:-1])]


def _with_host(pages: DataFrame) -> DataFrame:
    typed_df = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        col("html").cast("string"),
    )
    return typed_df.withColumn(
        "host", nullif(lower(regexp_extract("url", _HOST, 1)), lit(""))
    )
