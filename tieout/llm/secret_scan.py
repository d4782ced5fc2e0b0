"""Finding credentials: known formats by pattern, and unknown ones because they look random.

Every long token is put to the tests of :mod:`tieout.llm.randomness`. The tests are weak on short tokens, so the
p-value that a token needs is set from the whole corpus, for each encoding and class of length. Random tokens spread
evenly over the p-values and ordinary ones pile up near 0, so the upper half tells how many tokens above any cutoff
are random (Storey, 2002). The cutoff is the lowest at which the others stay within the false-discovery rate.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.batches import apply_text_udf
from tieout.llm.frames import with_column_evaluated_once
from tieout.llm.randomness import ALPHABETS, infer_encoding, randomness_p_value
from tieout.llm.spans import SPANS_SCHEMA, sort_spans, matches, span

# Known formats: the pattern, the group that holds the secret, and the fewest characters of that group.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
RANDOM_KIND = "random"
KINDS = (*SECRET_PATTERNS, RANDOM_KIND)
MIN_TOKEN_LENGTH = 12

_SYMBOL = "[A-Za-z0-9+/_-]"
_PLAIN_WORD = re.compile("[A-Z]?[a-z]+")
_PREFILTER_REGEX = r"""[:=] *["']?[A-Za-z0-9+/_.=-]{12}|AKIA"""
_BINS, _LOWEST_BIN = 200, 1
_FINDINGS_SCHEMA = (
    "array<struct<kind:string,start:int,end:int,stratum:string,bin:int,token:string>>"
)


def find_secrets(
    docs: DataFrame,
    text: str = "text",
    output: str = "secrets",
    false_discovery_rate: float = 0.05,
    shortest: int = MIN_TOKEN_LENGTH,
) -> DataFrame:
    """Add ``output``: the spans of each whole text that are secrets, by start and then in the order of ``KINDS``.

    A format matches leftmost and without overlap; different kinds may overlap, so a random value in a known format
    has both spans. A null or empty text has none. Repeated rows and null ids stay as they are, and a token counts
    once for the cutoffs however often it is copied. Other columns are kept, except one named ``output``.

    A token is a run of at least ``shortest`` characters of the encodings' alphabets, other than a plain word: small
    letters after at most one capital. An empty table stays empty.
    """
    if shortest < 4:
        raise ValueError(
            f"the tests need tokens of at least 4 characters, not {shortest}"
        )
    lowest_bins = fit_cutoffs(docs, text, false_discovery_rate, shortest)
    findings = _scan_text(text, shortest)
    cutoff = F.create_map(
        *(F.lit(value) for entry in lowest_bins.items() for value in entry)
    ).cast("map<string,int>")
    found = F.filter(
        findings,
        lambda item: (item["kind"] != RANDOM_KIND)
        | (item["bin"] >= cutoff[item["stratum"]]),
    )
    spans = F.transform(
        found, lambda item: span(item["kind"], item["start"], item["end"])
    )
    return with_column_evaluated_once(docs, output, sort_spans(spans, KINDS))


def find_credential_spans(text: Column) -> Column:
    """The assignments and access keys in a text, as spans of the kind ``secret``, in built-in functions only."""

    def of_format(pattern: str, group: int, fewest: int) -> Column:
        found = matches(text, pattern)
        found = F.filter(
            found,
            lambda match: F.length(F.regexp_extract(match["value"], pattern, group))
            >= fewest,
        )
        return F.transform(
            found, lambda match: span("secret", match["start"], match["end"])
        )

    spans = F.concat(
        *(of_format(*SECRET_PATTERNS[kind]) for kind in ("assign", "access"))
    )
    return F.when(text.rlike(_PREFILTER_REGEX), spans).otherwise(
        F.array().cast(SPANS_SCHEMA)
    )


def fit_cutoffs(
    docs: DataFrame,
    text: str = "text",
    false_discovery_rate: float = 0.05,
    shortest: int = MIN_TOKEN_LENGTH,
) -> dict[str, int]:
    """The lowest bin of p-values that counts as random, for each encoding and class of length in the corpus.

    Only the histograms are collected: 200 bins for each of 8 encodings and at most 60 classes of length.
    """
    tokens = docs.select(F.inline(_scan_text(text, shortest))).filter(
        F.col("kind") == RANDOM_KIND
    )
    histogram = (
        tokens.select("stratum", "bin", F.xxhash64("token"))
        .distinct()
        .groupBy("stratum", "bin")
        .count()
    )
    counts = defaultdict(dict)
    for stratum, number, count in histogram.collect():
        counts[stratum][number] = count
    return {
        stratum: find_cutoff_bin(bins, false_discovery_rate)
        for stratum, bins in counts.items()
    }


def find_cutoff_bin(counts: Mapping[int, int], false_discovery_rate: float) -> int:
    """The first bin from which random tokens explain all but the given share of the tokens.

    The count of the upper half is taken at its upper confidence limit, so that chance alone raises no cutoff.
    """
    from_bin = np.cumsum([counts.get(number, 0) for number in reversed(range(_BINS))])[
        ::-1
    ]
    upper_half = from_bin[_BINS // 2]
    random_per_bin = (upper_half + 2 * sqrt(upper_half + 1) + 2) / (_BINS // 2)
    explained = (
        random_per_bin * (_BINS - np.arange(_BINS))
        >= (1 - false_discovery_rate) * from_bin
    )
    return _LOWEST_BIN + int(explained[_LOWEST_BIN:].argmax())


def _scan_text(text: str, shortest: int) -> Column:
    """The matches of the known formats, and all tokens with their stratum and the bin of their p-value."""
    names = ("kind", "start", "end", "stratum", "bin", "token")
    types = (pa.string(), pa.int32(), pa.int32(), pa.string(), pa.int32(), pa.string())
    finding = pa.struct(zip(names, types))
    # No span is possible in a text without one of these, and Arrow looks for them many times faster than Python.
    marks = ["[0-9+/_-]", *["[A-Z0-9+/_-]"] * (shortest - 1)]
    unusual = (
        _SYMBOL * at + mark + _SYMBOL * (shortest - at - 1)
        for at, mark in enumerate(marks)
    )
    trace = "|".join([_PREFILTER_REGEX, SECRET_PATTERNS["hex"][0], *unusual])

    def scan(texts: pa.Array) -> pa.Array:
        findings = [[]] * len(texts)
        for row in np.flatnonzero(pc.match_substring_regex(texts, trace)):
            content = texts[row].as_py()
            findings[row] = [
                *_match_known_formats(content),
                *_score_candidate_tokens(content, shortest),
            ]
        return pa.array(findings, pa.list_(finding))

    return apply_text_udf(scan, _FINDINGS_SCHEMA, text)


def _match_known_formats(text: str) -> Iterator[tuple]:
    for kind, (pattern, group, fewest) in SECRET_PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[group]) >= fewest:
                yield kind, *match.span(), None, None, None


def _score_candidate_tokens(text: str, shortest: int) -> Iterator[tuple]:
    """Each long token, and its long parts, as a key often follows a prefix or a path that is not random."""
    unbroken = re.compile(f"[A-Za-z0-9]{{{shortest},}}")
    for match in re.finditer(f"{_SYMBOL}{{{shortest},}}", text):
        parts = (part.span() for part in unbroken.finditer(text, *match.span()))
        for start, end in sorted({match.span(), *parts}):
            token = text[start:end]
            if not _PLAIN_WORD.fullmatch(token) and (encoding := infer_encoding(token)):
                length_class = (len(token) ** 2).bit_length()
                number = min(
                    int(randomness_p_value(token, ALPHABETS[encoding]) * _BINS),
                    _BINS - 1,
                )
                yield RANDOM_KIND, start, end, f"{encoding}/{length_class}", number, token
