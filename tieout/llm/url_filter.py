"""Classify URLs using host and path rules and an arbitrarily large blocklist.

The blocklist is summarized in a blocked Bloom filter (Putze, Sanders and Singler, 2007): each URL sets one bit in each
of a single block's eight words, so a probe reads one block. The filter is broadcast and rules out nearly all pages
without a shuffle. Only possible matches go through an exact hash join with the blocklist to remove false positives.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil
from operator import and_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.frames import (
    null_to_empty,
    pack_rows,
    unpack_rows,
    with_column_evaluated_once,
)
from tieout.operators.skew import lookup_join
from tieout.scratch import stage

ALLOW, BLOCK = "allow", "block"
# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETERS = r"utm_[a-z]+|ref|gclid|fbclid|msclkid"
BITS_PER_URL = 16
# Caps the filter at 64 MiB. Beyond 33 million URLs the false positive rate rises, but verdicts remain exact.
MAX_BLOOM_BLOCKS = 1 << 20

_WORDS_PER_BLOCK = 8
_URL_PARTS_REGEX = r"://([^/?#]*)([^?#]*)\??([^#]*)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    blocklist: DataFrame,
    url: str = "url",
    output: str = "judgement",
    most_blocks: int = MAX_BLOOM_BLOCKS,
) -> DataFrame:
    """Add an ``output`` struct column with each URL's ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` flag.

    The longest matching rule applies, and block rules win ties. If no rule matches, a URL is blocked when its canonical
    form matches that of a ``url`` in ``blocklist``. A URL that is null or lacks ``://`` has an empty host and path, is
    never listed and is allowed. Duplicate pages and null ids are preserved, and the blocklist is deduplicated. Either
    DataFrame may be empty. Other columns are preserved; an existing ``output`` column is replaced.
    """
    blocked_urls = stage(
        blocklist.select(canonical_url(F.col("url")).alias("canonical"))
        .dropna()
        .distinct(),
        "blocklist",
    )
    packed_df = with_column_evaluated_once(
        pack_rows(pages), "canonical", canonical_url(F.col("row")[url])
    )
    probed_df = BlockedBloomFilter(blocked_urls, "canonical", most_blocks).probe(
        packed_df, "canonical", "possible"
    )
    lookup_df = blocked_urls.withColumn("listed", F.lit(True))
    verified_df = lookup_join(
        probed_df.filter("possible"), lookup_df, "canonical", "left", hashed=True
    )
    packed_df = verified_df.unionByName(
        probed_df.filter("not possible"), allowMissingColumns=True
    )

    raw_url = F.col("row")[url]
    packed_df = with_column_evaluated_once(
        packed_df,
        "parts",
        F.struct(url_host(raw_url).alias("host"), url_path(raw_url).alias("path")),
    )
    host = F.col("parts.host")
    path = F.col("parts.path")
    is_listed = F.isnotnull("listed")
    rule = _longest_matching_rule(host, path, rules)
    verdict = F.coalesce(rule["verdict"], F.when(is_listed, BLOCK).otherwise(ALLOW))
    result = F.struct(
        host,
        path,
        rule["name"].alias("rule"),
        verdict.alias("verdict"),
        is_listed.alias("listed"),
    )
    return unpack_rows(packed_df, output, result)


def url_host(url: Column) -> Column:
    """Extract the host: the text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased."""
    return F.translate(
        F.regexp_extract(null_to_empty(url), _URL_PARTS_REGEX, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def url_path(url: Column) -> Column:
    """Extract the path: the text after the host up to ``?`` or ``#``."""
    return F.regexp_extract(null_to_empty(url), _URL_PARTS_REGEX, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Strips the scheme, user info, default port, ``www.`` or ``m.`` prefix, trailing dot or slash, fragment and tracking
    parameters, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(
        url_host(url), r"^(.*@)?((www|m)\.(?=.+\..))?|\.?(:80|:443)?\z", ""
    )
    path = F.rtrim(url_path(url), F.lit("/"))
    params = F.split(F.regexp_extract(url, _URL_PARTS_REGEX, 3), "&")
    non_tracking_params = F.filter(
        params, lambda param: ~param.rlike(rf"^(({TRACKING_PARAMETERS})(=|\z)|\z)")
    )
    query = F.nullif(F.array_join(F.sort_array(non_tracking_params), "&"), F.lit(""))
    return F.concat(F.nullif(host, F.lit("")), F.concat_ws("?", path, query))


class BlockedBloomFilter:
    """A Bloom filter over a column's values, stored as a DataFrame of at most ``most_blocks`` 512-bit blocks."""

    def __init__(
        self, members: DataFrame, column: str, most_blocks: int = MAX_BLOOM_BLOCKS
    ):
        target_blocks = ceil(members.count() * BITS_PER_URL / (64 * _WORDS_PER_BLOCK))
        self._size = min(max(target_blocks, 1), most_blocks)
        words = F.array(*map(F.bit_or, self._bits(column)))
        self._blocks = stage(
            members.groupBy(self._block(column).alias("_block")).agg(
                words.alias("_words")
            ),
            "bloom",
        )

    def probe(self, df: DataFrame, column: str, output: str) -> DataFrame:
        """Add a boolean ``output`` column that is false if the value is null or definitely not in the filter."""
        joined_df = df.join(
            F.broadcast(self._blocks), self._block(column) == F.col("_block"), "left"
        )
        bit_checks = (
            F.col("_words")[i].bitwiseAND(mask) != 0
            for i, mask in enumerate(self._bits(column))
        )
        might_contain = F.coalesce(
            reduce(and_, bit_checks, F.isnotnull(column)), F.lit(False)
        )
        return joined_df.withColumn(output, might_contain).drop("_block", "_words")

    def _block(self, column: str) -> Column:
        return F.pmod(F.xxhash64(F.lit("block"), column), F.lit(self._size))

    @staticmethod
    def _bits(column: str) -> list[Column]:
        """Return a single-bit mask for each word in a block, selected by six bits of the value's hash."""
        shifts = (
            F.shiftright(F.xxhash64(column), 6 * i).bitwiseAND(63)
            for i in range(_WORDS_PER_BLOCK)
        )
        return [
            F.call_function("shiftleft", F.lit(1).cast("long"), shift.cast("int"))
            for shift in shifts
        ]


def _longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null if none matches."""
    case_expr = F.when(
        F.lit(False), F.lit(None).cast("struct<name:string,verdict:string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        case_expr = case_expr.when(
            is_match,
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
    return case_expr
