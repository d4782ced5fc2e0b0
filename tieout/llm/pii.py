"""PII detection by bootstrapped contextual extraction (Agichtein and Gravano, 2000), using only built-in functions.

Email addresses, IP addresses, card numbers and phone numbers are matched by regex and serve as seeds. The one or two
words preceding an identifier form a context pattern. Patterns and identifiers make up a corpus-wide bipartite graph
and are scored iteratively: a pattern by how many of its identifiers are likely PII, an identifier by the patterns that
precede it. Any identifier that follows a high-confidence pattern is then labelled as PII, regardless of its format.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.frames import (
    null_to_empty,
    pack_rows,
    unique_column_name,
    unpack_rows,
    with_column_evaluated_once,
)
from tieout.llm.spans import SPANS_SCHEMA, sort_spans, matches, redact_spans, span
from tieout.operators.skew import lookup_join
from tieout.scratch import stage, stage_with_cleanup

# Seed regexes. Possessive quantifiers and lookbehinds limit backtracking and redundant match attempts, so a very long
# run of letters or digits is scanned in linear time without overflowing the stack.
PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LEARNED_KIND = "identifier"
KINDS = (*PII_PATTERNS, LEARNED_KIND)

_PREFILTER_REGEX = "[0-9@]"
# Candidate identifiers: grouped digits, or a token containing a digit or an at sign.
_GROUPED_DIGITS = r"\+?\(?[0-9](?:[ ().-]{0,2}[0-9]){5,}+(?:[\w.%+@/-]*\w)?"
_TOKEN = r"(?=[A-Za-z_.%+/-]*+[0-9@])[\w@][\w.%+@/-]{4,}\w"
_CANDIDATE = rf"(?<![\w.%+@/-])(?:{_GROUPED_DIGITS}|{_TOKEN})"
_WORD_SEPARATOR = r"[^\p{L}\p{N}]+"
_FIRST_TWO_WORDS = r"^(?:[^\p{L}\p{N}]*+[\p{L}\p{N}]++){1,2}"
# Caps the size of the only table that is always broadcast. Slot collisions only add extra words to count.
_HASH_FILTER_SLOTS = 1 << 22


def find_personal_data(
    docs: DataFrame,
    text: str = "text",
    output: str = "personal_data",
    min_confidence: float = 0.6,
    min_support: int = 3,
    iterations: int = 3,
) -> DataFrame:
    """Add an ``output`` column with the PII spans in each full text, sorted by start offset and then ``KINDS`` order.

    Each regex yields leftmost, non-overlapping matches, and matches that fail validation are dropped. Spans of
    different kinds may overlap. A pattern needs ``min_support`` distinct identifiers scored as PII, so duplicate texts
    add no support. Null or empty texts have no spans. Duplicate rows and null ids are preserved, as are other columns,
    except that an existing ``output`` column is replaced. Empty input gives empty output. The texts are shuffled only
    if the learned spans are too large to broadcast.
    """
    texts = docs.select(null_to_empty(text).alias("text"))

    def find_learned_spans() -> DataFrame:
        mentions = stage(_extract_mentions(texts), "mentions")
        patterns = learn_patterns(
            texts, mentions, min_confidence, min_support, iterations
        )
        matched = lookup_join(mentions.filter("not seed"), patterns, "pattern", "semi")
        return matched.groupBy("digest").agg(
            F.collect_set(span(LEARNED_KIND, F.col("start"), F.col("end"))).alias(
                "learned"
            )
        )

    learned_spans = stage_with_cleanup(find_learned_spans, "discovered")
    joined = lookup_join(
        pack_rows(docs, digest=_digest(null_to_empty(text))),
        learned_spans,
        "digest",
        "left",
    )
    spans = F.concat(
        find_seed_spans(null_to_empty(F.col("row")[text])),
        F.coalesce("learned", F.array().cast(SPANS_SCHEMA)),
    )
    return unpack_rows(
        with_column_evaluated_once(joined, "spans", sort_spans(spans, KINDS)),
        output,
        F.col("spans"),
    )


def redact_personal_data(
    docs: DataFrame, text: str = "text", also: Column | None = None, **options
) -> DataFrame:
    """Replace the spans from :func:`find_personal_data` and ``also`` with placeholders such as ``[EMAIL]``.

    Everything else is left unchanged, including null texts.
    """
    spans_col = unique_column_name(docs, "spans")
    annotated = find_personal_data(docs, text, spans_col, **options)
    if also is not None:
        annotated = with_column_evaluated_once(
            annotated, spans_col, sort_spans(F.concat(spans_col, also), KINDS)
        )
    return annotated.withColumn(text, redact_spans(F.col(text), F.col(spans_col))).drop(
        spans_col
    )


def find_seed_spans(text: Column) -> Column:
    """Return the spans that match one of the ``PII_PATTERNS`` and pass validation, ordered by kind."""

    def find_spans(kind: str) -> Column:
        valid = F.filter(
            matches(text, PII_PATTERNS[kind]),
            lambda match: _is_valid_match(kind, match["value"]),
        )
        return F.transform(
            valid, lambda match: span(kind, match["start"], match["end"])
        )

    return F.when(
        text.rlike(_PREFILTER_REGEX), F.concat(*map(find_spans, PII_PATTERNS))
    ).otherwise(F.array().cast(SPANS_SCHEMA))


def learn_patterns(
    texts: DataFrame,
    mentions: DataFrame,
    min_confidence: float,
    min_support: int,
    iterations: int,
) -> DataFrame:
    """Return ``pattern`` and ``confidence`` for each context pattern that reaches ``min_confidence``.

    Confidence is precision times selectivity. Precision is the mean belief score of the pattern's identifiers,
    smoothed with one negative pseudo-count. Selectivity is the fraction of its occurrences that precede any identifier,
    which filters out stop words such as "the". Seeds have a belief of 1. For other identifiers, belief is the
    probability that at least one of their confident patterns is correct (noisy-OR).
    """
    graph = stage(
        mentions.select("pattern", "instance", "seed").distinct(), "pattern-graph"
    )
    belief = F.when(F.col("seed"), 1.0).otherwise(F.col("belief"))
    precision = (F.sum(belief) / (F.count("*") + 1)).alias("precision")
    support = F.count(belief).alias("support")
    selectivity_dfs = []

    def select_confident_patterns(edges: DataFrame) -> DataFrame:
        stats = edges.groupBy("pattern").agg(precision, support)
        candidates = stage(
            stats.filter(f"precision >= {min_confidence} and support >= {min_support}"),
            "patterns",
        )
        # Counting occurrences requires a full corpus scan, so do it only for candidates that passed the thresholds.
        new_patterns = reduce(
            lambda acc, df: acc.join(df, "pattern", "anti"),
            selectivity_dfs,
            candidates.select("pattern"),
        )
        if not selectivity_dfs or not new_patterns.isEmpty():
            selectivity_dfs.append(
                stage(
                    _compute_selectivity(new_patterns, texts, mentions), "selectivity"
                )
            )
        scored = candidates.join(reduce(DataFrame.union, selectivity_dfs), "pattern")
        scored = scored.selectExpr("pattern", "precision * selectivity as confidence")
        return stage(scored.filter(F.col("confidence") >= min_confidence), "patterns")

    patterns = select_confident_patterns(
        graph.withColumn("belief", F.lit(None).cast("double"))
    )
    for _ in range(iterations - 1):
        if patterns.isEmpty():
            break
        prob_all_wrong = F.product(1 - F.col("confidence"))
        beliefs = (
            lookup_join(graph, patterns, "pattern")
            .groupBy("instance")
            .agg((1 - prob_all_wrong).alias("belief"))
        )
        patterns = select_confident_patterns(
            lookup_join(graph, beliefs, "instance", "left")
        )
    return patterns


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per candidate identifier and preceding pattern, with the ``digest`` of the source text."""
    text, value = F.col("text"), F.col("value")
    df = texts.filter(text.rlike(_PREFILTER_REGEX))
    df = with_column_evaluated_once(df, "digest", _digest(text)).select(
        "digest", F.inline(matches(text, _CANDIDATE))
    )
    # Reverse the preceding text to extract its last two words in linear time, however far back they are.
    df = with_column_evaluated_once(
        df,
        "words",
        _words(F.reverse(F.regexp_extract(F.reverse("before"), _FIRST_TWO_WORDS, 0))),
    )
    last, previous = (F.try_element_at("words", F.lit(index)) for index in (-1, -2))

    def has_valid_match(kind: str) -> Column:
        return F.exists(
            F.regexp_extract_all(value, F.lit(PII_PATTERNS[kind]), 0),
            lambda match: _is_valid_match(kind, match),
        )

    return with_column_evaluated_once(
        df, "seed", reduce(or_, map(has_valid_match, PII_PATTERNS))
    ).select(
        "digest",
        "start",
        "end",
        "seed",
        F.xxhash64(F.lower(value)).alias("instance"),
        F.explode(
            F.array_compact(F.array(last, F.concat(previous, F.lit(" "), last)))
        ).alias("pattern"),
    )


def _compute_selectivity(
    patterns: DataFrame, texts: DataFrame, mentions: DataFrame
) -> DataFrame:
    """Return each ``pattern`` with the fraction of its occurrences in the corpus that precede an identifier.

    Unigrams and bigrams are prefiltered by pattern hash and partially aggregated in each task before the shuffle.
    """
    slot = F.pmod(F.xxhash64("pattern"), F.lit(_HASH_FILTER_SLOTS))
    hash_filter = F.broadcast(patterns.select(slot.alias("slot")).distinct())
    words = F.col("words")
    bigrams = F.arrays_zip(
        F.array_prepend(words, F.lit(None).cast("string")).alias("previous"),
        words.alias("last"),
    )
    occurrences = (
        with_column_evaluated_once(texts, "words", _words(F.col("text")))
        .select(F.inline(bigrams))
        .select(
            F.explode(F.array("last", F.concat("previous", F.lit(" "), "last"))).alias(
                "pattern"
            )
        )
        .join(hash_filter, slot == F.col("slot"), "semi")
    )
    mention_counts = mentions.groupBy("pattern").agg(F.count("*").alias("uses"))
    counts = patterns.join(mention_counts, "pattern").join(
        occurrences.groupBy("pattern").count(), "pattern"
    )
    return counts.selectExpr("pattern", "least(uses / count, 1) as selectivity")


def _is_valid_match(kind: str, value: Column) -> Column:
    """Check whether a regex match is a valid value for ``kind``."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(
            F.split(value, r"\."),
            lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
        )
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), _WORD_SEPARATOR), "")


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))
