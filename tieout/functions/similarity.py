"""Name similarity scoring.

The score is ``100 * 2 * L / (len(a) + len(b))``, rounded half to even, where ``L`` is the length of the
longest common subsequence in code points. Two empty names score 100. This is not the Levenshtein ratio:
``ab`` and ``ba`` score 50.
"""

from numbers import Integral

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tieout.functions.subsequence import score_pairs
from tieout.functions.text import normalize_name

DEFAULT_THRESHOLD = 75


def validate_threshold(threshold: int) -> None:
    """Raise ``ValueError`` unless ``threshold`` is an integer from 0 to 100."""
    if (
        isinstance(threshold, bool)
        or not isinstance(threshold, Integral)
        or not 0 <= threshold <= 100
    ):
        raise ValueError(
            f"the threshold must be a whole number from 0 to 100, not {threshold!r}"
        )


def similarity(
    left: Column | str, right: Column | str, *, once: bool = False
) -> Column:
    """Score two strings from 0 to 100 without normalizing them. Return null if either is null.

    Set ``once`` when the score is both filtered on and selected. It marks the UDF as nondeterministic, which stops
    Spark from evaluating it separately for each use.
    """
    score_udf = F.arrow_udf(_score_batch, IntegerType())
    return (score_udf.asNondeterministic() if once else score_udf)(left, right)


def name_similarity(left: Column | str, right: Column | str) -> Column:
    """Score two raw names after normalizing case and punctuation."""
    return similarity(normalize_name(left), normalize_name(right))


def min_ratio_for_threshold(threshold: int) -> float:
    """Return a lower bound on ``2 * L / (len(a) + len(b))`` for a pair that reaches ``threshold``.

    The bound allows for rounding up to the threshold, with a margin so that floating-point error cannot drop a match.
    """
    return (threshold - 0.500001) / 100


def _score_batch(left: pa.Array, right: pa.Array) -> pa.Array:
    null_mask = np.asarray(left.is_null()) | np.asarray(right.is_null())
    scores = score_pairs(left.fill_null(""), right.fill_null(""))
    return pa.array(scores, pa.int32(), mask=null_mask)
