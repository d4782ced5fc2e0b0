"""Extract the main text of web pages by diffing each page against the page with the most similar URL.

Pages on a host are generated from templates, and pages with similar paths most likely share one. The addresses (path
and query) of each host are therefore sorted, each page is paired with the closer of its two neighbours, their text
lines are aligned by longest common subsequence (LCS), and the shared lines are removed.

Ads and reader comments differ between pages. They are removed along with the surrounding shared lines if their
container is outside the article, or if the markup identifies them as boilerplate. Diffing would also remove passages
quoted by both articles, so a shared line is kept if it is part of the body text of a declared article.

Only line hashes are sorted and paired. The sort is range-partitioned across all hosts, so a large host is spread over
many tasks.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import accumulate
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.batches import to_struct_array, apply_text_udf, iter_slices
from tieout.llm.frames import (
    null_to_empty,
    pack_rows,
    unpack_rows,
    with_column_evaluated_once,
)
from tieout.llm.html_lines import Element, Line, is_in_article, page_lines
from tieout.operators.ranking import with_row_index
from tieout.operators.skew import lookup_join
from tieout.scratch import stage, stage_with_cleanup

# Template lines are rarely this long. A neighbour that shares most of a page's text in such lines is a duplicate.
MIN_PARAGRAPH_CHARS = 200
# If no article is declared, use the smallest element containing the headline and this fraction of the unshared text.
MIN_ARTICLE_SHARE = 2 / 3

_URL_KEY_COLUMNS = ["host", "address"]
_PAGE_KEY_COLUMNS = [*_URL_KEY_COLUMNS, "version"]


def extract_main_text(
    pages_df: DataFrame, html: str = "html", url: str = "url", output: str = "text"
) -> DataFrame:
    """Add a column ``output`` with each page's article lines in document order, joined by newlines.

    Null or empty pages give an empty string, and malformed markup is parsed on a best-effort basis. Extraction relies
    on markup alone if a page cannot be paired: its URL is null or has no host, it is the only address on its host, or
    its neighbours are duplicates of it. Duplicate rows are preserved and never paired with each other. Empty input
    gives empty output. An existing ``output`` column is replaced; all other columns are preserved. Pages are shuffled
    only if the table of lines to remove is too large to broadcast.
    """
    keys = _page_keys(F.col(url), F.col(html))
    shared_lines_df = stage_with_cleanup(
        lambda: shared_lines(pages_df, html, url), "shared-lines"
    )
    joined_df = lookup_join(
        pack_rows(pages_df, **keys), shared_lines_df, _PAGE_KEY_COLUMNS, "left"
    )

    def extract_text(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for contents, shared_indices in batches:
            for batch_slice in iter_slices(contents):
                rows = zip(
                    contents[batch_slice].to_pylist(),
                    shared_indices[batch_slice].to_pylist(),
                )
                yield pa.array(
                    [
                        _remove_template_lines(page_lines(page), set(indices or ()))
                        for page, indices in rows
                    ],
                    pa.string(),
                )

    text_col = F.arrow_udf(extract_text, "string")(
        null_to_empty(F.col("row")[html]), "shared"
    )
    return unpack_rows(
        with_column_evaluated_once(joined_df, "extracted", text_col),
        output,
        F.col("extracted"),
    )


def shared_lines(
    pages_df: DataFrame, html: str = "html", url: str = "url"
) -> DataFrame:
    """Return the distinct pages that share lines with their paired page, with the line indices in ``shared``.

    Each page is paired with the neighbouring address that has the longer common prefix, or the earlier one on a tie.
    If that neighbour is a duplicate of the page, the other is used. When an address has several page versions, one
    represents it as a neighbour.
    """
    keys = _page_keys(F.col(url), F.col(html))
    keyed_df = pages_df.select(
        *(key.alias(name) for name, key in keys.items()), F.col(html).alias("html")
    )
    outline_col = apply_text_udf(
        _outlines, "struct<hashes:array<long>,sizes:array<int>>", "html"
    )
    outlines_df = with_column_evaluated_once(
        keyed_df.filter("host != ''"), "outline", outline_col
    ).select(*_PAGE_KEY_COLUMNS, "outline.*")
    outlines_df = stage(outlines_df.distinct(), "outlines")

    def align_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared_indices = pa.array(
                [_find_template_indices(**page.as_py()) for page in batch["page"]],
                pa.list_(pa.int32()),
            )
            yield batch.select(_PAGE_KEY_COLUMNS).append_column(
                "shared", shared_indices
            )

    return (
        lookup_join(outlines_df, _find_neighbour_pages(outlines_df), _URL_KEY_COLUMNS)
        .select(
            *_PAGE_KEY_COLUMNS,
            F.struct("address", "hashes", "sizes", "neighbours").alias("page"),
        )
        .mapInArrow(
            align_pages, "host string, address string, version long, shared array<int>"
        )
        .filter("size(shared) > 0")
    )


def find_lcs_indices(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence, using linear memory (Hirschberg, 1975)."""

    def align(indices: Iterable[int], right_items: Sequence[int]) -> list[int]:
        common = {left[idx] for idx in indices}.intersection(right_items)
        indices = [idx for idx in indices if left[idx] in common]
        left_items, right_items = [left[idx] for idx in indices], [
            item for item in right_items if item in common
        ]
        if len(indices) == 1 or left_items == right_items:
            return indices
        mid = len(indices) // 2
        forward = _compute_lcs_lengths(left_items[:mid], right_items)
        backward = _compute_lcs_lengths(left_items[mid:][::-1], right_items[::-1])
        split_idx = int(np.argmax(forward + backward[::-1]))
        return align(indices[:mid], right_items[:split_idx]) + align(
            indices[mid:], right_items[split_idx:]
        )

    return align(range(len(left)), right)


def _page_keys(url: Column, html: Column) -> dict[str, Column]:
    """Return the join keys: lowercase host, path with query, and a content hash that distinguishes page versions."""
    host, address = (
        F.regexp_extract(null_to_empty(url), "://([^/?#]*)([^#]*)", group)
        for group in (1, 2)
    )
    return {
        "host": F.lower(host),
        "address": address,
        "version": F.xxhash64(null_to_empty(html)),
    }


def _outlines(contents: pa.Array) -> pa.Array:
    """Return the line hashes and line lengths of each page, with length 0 for lines excluded by the markup."""
    hashes, sizes = [], []
    for lines in map(page_lines, contents.to_pylist()):
        hashes.append(
            [xxhash.xxh3_64_intdigest(line.text.encode()) >> 1 for line in lines]
        )
        sizes.append([len(line.text) * line.eligible for line in lines])
    return to_struct_array(
        hashes=pa.array(hashes, pa.list_(pa.int64())),
        sizes=pa.array(sizes, pa.list_(pa.int32())),
    )


def _find_neighbour_pages(outlines_df: DataFrame) -> DataFrame:
    """Return each address with the previous and next address on its host, and the line hashes of one page at each."""
    deduplicated_df = (
        outlines_df.filter("size(hashes) > 0")
        .groupBy(*_URL_KEY_COLUMNS)
        .agg(F.min_by("hashes", "version").alias("hashes"))
    )
    indexed_df = with_row_index(deduplicated_df, _URL_KEY_COLUMNS, "number")
    adjacent_df = indexed_df.select(
        F.expr("explode(array(number - 1, number + 1)) as number"),
        "host",
        "address",
        "hashes",
    )
    adjacent_df = adjacent_df.withColumn("page", F.struct("address", "hashes"))
    neighbours_df = adjacent_df.groupBy("number", "host").agg(
        F.sort_array(F.collect_list("page")).alias("neighbours")
    )
    return indexed_df.join(neighbours_df, ["number", "host"]).select(
        *_URL_KEY_COLUMNS, "neighbours"
    )


def _find_template_indices(
    address: str, hashes: list[int], sizes: list[int], neighbours: list[dict]
) -> list[int]:
    for neighbour in sorted(
        neighbours, key=lambda page: -len(commonprefix([address, page["address"]]))
    ):
        indices = [
            idx for idx in find_lcs_indices(hashes, neighbour["hashes"]) if sizes[idx]
        ]
        shared_sizes = [sizes[idx] for idx in indices]
        if (
            sum(shared_sizes)
            < sum(sizes)
            >= 2 * sum(size for size in shared_sizes if size >= MIN_PARAGRAPH_CHARS)
        ):
            return indices
    return []


def _remove_template_lines(lines: list[Line], shared_indices: Collection[int]) -> str:
    """Join the eligible lines, dropping template lines unless they are in the body text of a declared article."""
    content_containers = {
        line.element.box
        for idx, line in enumerate(lines)
        if line.eligible and idx not in shared_indices
    }

    def is_article_body(line: Line) -> bool:
        element = line.element
        return is_in_article(element) and (
            element.box is element.region or element.box in content_containers
        )

    template_indices = {
        *shared_indices,
        *_find_template_container_lines(lines, shared_indices),
    }
    content_lines = (
        line
        for idx, line in enumerate(lines)
        if line.eligible and (idx not in template_indices or is_article_body(line))
    )
    return "\n".join(line.text for line in content_lines)


def _find_template_container_lines(
    lines: list[Line], shared_indices: Collection[int]
) -> list[int]:
    """The places of all lines in the boxes beside the story that hold a shared line, such as "Our readers say"."""
    if not shared_indices or not (
        article := _infer_article_element(lines, shared_indices)
    ):
        return []
    # Map each element to its outermost ancestor that does not also contain the article.
    subtree_roots = {article: article}
    element = article
    while element := element.parent:
        subtree_roots[element] = None
    for line in lines:
        element, path = line.element, []
        while element not in subtree_roots:
            path.append(element)
            element = element.parent
        subtree_roots |= {node: subtree_roots[element] or path[-1] for node in path}
    template_containers = {
        subtree_roots[lines[idx].element] for idx in shared_indices
    } - {article, None}
    return [
        idx
        for idx, line in enumerate(lines)
        if subtree_roots[line.element] in template_containers
    ]


def _infer_article_element(
    lines: list[Line], shared_indices: Collection[int]
) -> Element | None:
    """Infer the article element of a page that declares none. Return None unless the page has an unshared headline."""
    unique_mask = [
        line.eligible and idx not in shared_indices for idx, line in enumerate(lines)
    ]
    headline = next(
        (
            line.element
            for line, is_unique in zip(lines, unique_mask)
            if is_unique and line.element.tag == "h1"
        ),
        None,
    )
    if headline is None or is_in_article(headline):
        return None
    offsets = list(accumulate((len(line.text) for line in lines), initial=0))
    unique_chars_before = dict(
        zip(
            offsets,
            accumulate(
                (
                    len(line.text) * is_unique
                    for line, is_unique in zip(lines, unique_mask)
                ),
                initial=0,
            ),
        )
    )
    article = headline
    min_chars = max(
        MIN_ARTICLE_SHARE * unique_chars_before[offsets[-1]], 2 * headline.size
    )
    while (
        article.parent
        and unique_chars_before[offsets[article.end]]
        - unique_chars_before[offsets[article.end] - article.size]
        < min_chars
    ):
        article = article.parent
    return article


def _compute_lcs_lengths(left: Sequence[int], right: Sequence[int]) -> np.ndarray:
    """Return the LCS length of ``left`` and each prefix of ``right``, using a bit-parallel algorithm."""
    indices_by_item = defaultdict(list)
    for idx, item in enumerate(right):
        indices_by_item[item].append(idx)

    @lru_cache(maxsize=1024)
    def get_match_mask(item: int) -> int:
        return sum(1 << idx for idx in indices_by_item[item])

    unmatched_bits = full_mask = (1 << len(right)) - 1
    for item in left:
        match = unmatched_bits & get_match_mask(item)
        unmatched_bits = (
            (unmatched_bits + match) | (unmatched_bits - match)
        ) & full_mask
    matched_bits = np.frombuffer(
        (unmatched_bits ^ full_mask).to_bytes(len(right) // 8 + 1, "little"), np.uint8
    )
    return np.append(
        0,
        np.unpackbits(matched_bits, count=len(right), bitorder="little").cumsum(
            dtype=np.int64
        ),
    )
