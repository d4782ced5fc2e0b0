"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

Each language has a reference text, stored as a suffix automaton. A document is parsed greedily, from left to right,
into the longest phrases that occur in that reference. Encoding a phrase takes ``log2(reference length)`` bits, so the
phrase count times that logarithm estimates the cross entropy. The language with the lowest estimate is predicted.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.batches import (
    to_struct_array,
    to_byte_buffer,
    sizes_to_offsets,
    apply_text_udf,
    concat_ranges,
)
from tieout.llm.frames import with_column_evaluated_once
from tieout.scratch import release_staged, stage

UNDETERMINED = "und"
# Limits the broadcast size: the sample hashes, and automata of at most 36 bytes per reference byte.
MOST_LANGUAGES = 256

_PIECE_CHARS = 128
_LANE_BYTES = 512
_RUN_UP_BYTES = 96
# This byte never occurs in valid UTF-8.
_PADDING = 0xFF
_PREDICTION = "struct<lang:string,score:double,bits_per_byte:double>"


@dataclass(frozen=True)
class LanguageModel:
    """The reference length and suffix automaton of each language. Automaton rows are ``(state, byte, next state)``."""

    languages: list[str]
    lengths: list[int]
    automata: list[np.ndarray]


def fit_language_model(
    labelled_df: DataFrame,
    text: str = "text",
    label: str = "lang",
    sample_rows: int = 1000,
    reference_bytes: int = 65536,
) -> LanguageModel:
    """Fit a model on labelled texts, ignoring duplicates and rows with a null label or no letters.

    The model is fitted on a bounded sample. Each language's texts are hashed into ``sample_rows`` buckets, and the
    texts with the lowest hash in each bucket are interleaved into a reference of at most ``reference_bytes``. The model
    is therefore independent of row order, and no single task has to hold all the texts of a language.
    """
    texts_df = labelled_df.select(
        F.col(label).alias("lang"),
        F.col(text).alias("text"),
        F.xxhash64(text).alias("draw"),
    )
    texts_df = texts_df.filter(F.isnotnull("lang") & has_letter(F.col("text")))
    buckets_df = texts_df.groupBy("lang", F.pmod("draw", F.lit(sample_rows))).agg(
        F.min("draw").alias("draw")
    )
    sample_keys_df = stage(buckets_df.select("lang", "draw"), "language-sample")
    if sample_keys_df.select("lang").distinct().count() > MOST_LANGUAGES:
        raise ValueError(f"column {label} holds more than {MOST_LANGUAGES} languages")

    def build_automaton(sample: pa.Table) -> pa.Table:
        reference = _interleave(sample.sort_by("draw")["end"].to_pylist())[
            :reference_bytes
        ]
        automaton = suffix_automaton(reference).tobytes()
        return pa.table(
            {
                "lang": sample["lang"][:1],
                "length": [len(reference)],
                "automaton": [automaton],
            }
        )

    model_rows = sorted(
        texts_df.join(F.broadcast(sample_keys_df), ["lang", "draw"], "semi")
        # References are built from the end of each text, so only this suffix can be used.
        .select(
            "lang",
            "draw",
            F.right(
                _letters(F.col("text")), F.lit(reference_bytes + _PIECE_CHARS)
            ).alias("end"),
        )
        .distinct()
        .groupBy("lang")
        .applyInArrow(build_automaton, "lang string, length long, automaton binary")
        .collect()
    )
    release_staged(sample_keys_df)
    automata = [
        np.frombuffer(row.automaton, np.int32).reshape(-1, 3) for row in model_rows
    ]
    return LanguageModel(
        [row.lang for row in model_rows], [row.length for row in model_rows], automata
    )


def identify_languages(
    docs_df: DataFrame,
    model: LanguageModel,
    text: str = "text",
    output: str = "language",
) -> DataFrame:
    """Add a struct column ``output`` with the predicted ``lang``, ``score`` and ``bits_per_byte`` of each full text.

    The score is a softmax confidence from 0 to 1, where each phrase saved multiplies the odds by e. Ties resolve to the
    language that sorts first. Null texts and texts without letters get ``und`` with score 0 and null entropy, as do all
    texts if the model has no languages. Rows are scored independently, so duplicate rows and null ids are preserved,
    and empty input gives empty output. An existing ``output`` column is replaced; all other columns are preserved.
    """
    broadcast_automata = docs_df.sparkSession.sparkContext.broadcast(model.automata)
    labels = [*model.languages, UNDETERMINED]
    bits_per_phrase = np.log2(np.array(model.lengths) + 1.0)

    def predict(texts: pa.Array) -> pa.Array:
        sizes = np.diff(to_byte_buffer(texts)[1])
        is_scorable = (sizes > 0) & (len(labels) > 1)
        label_indices = np.full(len(texts), len(labels) - 1)
        scores = np.zeros(len(texts))
        entropies = np.zeros(len(texts))
        if is_scorable.any():
            bits = (
                np.column_stack(list(count_phrases(texts, broadcast_automata.value)))[
                    is_scorable
                ]
                * bits_per_phrase
            )
            min_bits = bits.min(axis=1)
            label_indices[is_scorable] = bits.argmin(axis=1)
            scores[is_scorable] = 1 / np.exp(
                (min_bits[:, None] - bits) / bits_per_phrase.mean()
            ).sum(axis=1)
            entropies[is_scorable] = min_bits / sizes[is_scorable]
        lang = pa.array(labels).take(label_indices)
        return to_struct_array(
            lang=lang,
            score=scores,
            bits_per_byte=pa.array(entropies, mask=~is_scorable),
        )

    return with_column_evaluated_once(
        docs_df,
        output,
        apply_text_udf(predict, _PREDICTION, _letters(F.col(text)), size=8 << 20),
    )


def has_letter(text: Column) -> Column:
    """Return whether the text contains a letter, which language identification requires. Null gives false."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def suffix_automaton(text: bytes) -> np.ndarray:
    """Build the suffix automaton of ``text`` as ``(state, byte, next state)`` rows. Paths from state 0 are substrings.

    Uses the online construction of Blumer et al. (1985), with at most two states and three transitions per byte.
    """
    transitions = [{}]
    suffix_links = [-1]
    depths = [0]
    last = 0

    def add_state(
        state_transitions: dict[int, int], suffix_link: int, depth: int
    ) -> int:
        transitions.append(state_transitions)
        suffix_links.append(suffix_link)
        depths.append(depth)
        return len(transitions) - 1

    for byte in text:
        state, last = last, add_state({}, 0, depths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        next_state = suffix_links[last] = transitions[state][byte]
        if depths[next_state] > depths[state] + 1:
            suffix_links[next_state] = suffix_links[last] = add_state(
                dict(transitions[next_state]),
                suffix_links[next_state],
                depths[state] + 1,
            )
            while state >= 0 and transitions[state].get(byte) == next_state:
                transitions[state][byte] = suffix_links[last]
                state = suffix_links[state]
    rows = [
        (state, byte, target)
        for state, state_transitions in enumerate(transitions)
        for byte, target in state_transitions.items()
    ]
    return np.array(rows, np.int32).reshape(-1, 3)


def count_phrases(texts: pa.Array, automata: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield, for each automaton, the number of longest-match phrases per text. An unknown byte counts as one phrase.

    Texts are split into fixed-size lanes that are parsed in lockstep. A parse converges quickly from any start state,
    so a short warm-up on the preceding bytes almost always predicts a lane's start state. Mispredicted lanes are
    reparsed sequentially.
    """
    data, offsets = to_byte_buffer(texts)
    lane_counts = -(-np.diff(offsets) // _LANE_BYTES)
    lane_indices = concat_ranges(np.zeros_like(lane_counts), lane_counts)
    starts = np.repeat(offsets[:-1], lane_counts) + _LANE_BYTES * lane_indices
    is_continuation = np.append(lane_indices > 0, False)
    lanes = sliding_window_view(np.pad(data, (0, _LANE_BYTES)), _LANE_BYTES)[starts]
    lanes[
        np.arange(_LANE_BYTES)
        >= (np.repeat(offsets[1:], lane_counts) - starts)[:, None]
    ] = _PADDING
    steps = np.ascontiguousarray(lanes.T)
    warmup_steps = np.roll(steps[-_RUN_UP_BYTES:], 1, axis=1)
    for automaton in automata:
        table, symbols = _build_transition_table(automaton)
        start_states = (
            _parse_lanes(table, symbols, warmup_steps, np.zeros(len(lanes), np.int32))[
                0
            ]
            * is_continuation[:-1]
        )
        end_states, phrase_counts = _parse_lanes(table, symbols, steps, start_states)
        for lane in (
            np.flatnonzero(
                is_continuation[1:-1] & (start_states[1:] != end_states[:-1])
            )
            + 1
        ):
            while is_continuation[lane] and start_states[lane] != end_states[lane - 1]:
                start_states[lane] = end_states[lane - 1]
                end_states[lane], phrase_counts[lane] = _parse_lane(
                    table.data, symbols[lanes[lane]].tolist(), int(start_states[lane])
                )
                lane += 1
        yield np.diff(sizes_to_offsets(phrase_counts)[sizes_to_offsets(lane_counts)])


def _parse_lanes(
    table: np.ndarray, symbols: np.ndarray, steps: np.ndarray, states: np.ndarray
) -> list[np.ndarray]:
    """Return the end state of each lane and the number of phrases that start in it."""
    phrase_counts = np.zeros_like(states)
    for step in steps:
        transitions = table.take(states + symbols.take(step))
        phrase_counts += transitions & 1
        states = transitions >> 1
    return [states, phrase_counts]


def _parse_lane(table: memoryview, symbols: list[int], state: int) -> tuple[int, int]:
    phrase_count = 0
    for symbol in symbols:
        transition = table[state + symbol]
        phrase_count = phrase_count + (transition & 1)
        state = transition >> 1
    return state, phrase_count


def _build_transition_table(automaton: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat transition table indexed by state and symbol, and the byte-to-symbol mapping.

    Each entry packs the row offset of the next state with a low bit that flags the start of a new phrase. Row 0 is the
    state outside any phrase. A task holds only one table at a time, regardless of the number of languages.
    """
    states, labels, targets = automaton.T
    alphabet = labels[states == 0]
    padding_symbol = len(alphabet) + 1
    width = len(alphabet) + 2
    symbols = np.full(256, len(alphabet), np.int32)
    symbols[alphabet], symbols[_PADDING] = np.arange(len(alphabet)), padding_symbol
    transitions = (targets + 1) * width << 1
    new_phrase_row = np.array([*(transitions[states == 0] | 1), 1, 0], np.int32)
    table = np.tile(new_phrase_row, targets.max(initial=0) + 2)
    table[(states + 1) * width + symbols[labels]] = transitions
    return table, symbols


def _letters(text: Column) -> Column:
    """Normalise text to lowercase words delimited and padded by single spaces, or null if it has no letters."""
    padded = F.concat(F.lit(" "), F.lower(text), F.lit(" "))
    return F.when(has_letter(text), F.regexp_replace(padded, r"[^\p{L}\p{M}]+", " "))


def _interleave(excerpts: list[str]) -> bytes:
    """Interleave chunks of the excerpts round-robin, last chunks first, since documents often start with boilerplate."""

    def split_from_end(text: str) -> list[str]:
        return [
            text[max(end - _PIECE_CHARS, 0) : end]
            for end in range(len(text), 0, -_PIECE_CHARS)
        ]

    return "".join(
        chunk
        for chunks in zip_longest(*map(split_from_end, excerpts), fillvalue="")
        for chunk in chunks
    ).encode()
