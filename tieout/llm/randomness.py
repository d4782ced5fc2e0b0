"""Statistical tests for whether a token was drawn uniformly at random from an encoding's alphabet.

Each test returns a p-value that is roughly uniform for random tokens and near 0 for words, names and counters.
"""

from collections import Counter
from itertools import pairwise
from math import erfc, exp, lgamma, log, sqrt
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

# Alphabets of common key encodings, smallest first.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_letters,
    "base64": digits + ascii_letters + "+/",
    "base64url": digits + ascii_letters + "-_",
}


def infer_encoding(token: str) -> str | None:
    """Return the smallest encoding covering the token. Letters alone map to base62, so words fail for having no digits."""
    if token.isalpha():
        return "base62"
    symbols = set(token)
    return next(
        (name for name, alphabet in ALPHABETS.items() if symbols.issubset(alphabet)),
        None,
    )


def randomness_p_value(token: str, alphabet: str) -> float:
    """Combine the p-values of all tests using Fisher's method."""
    tests = (uniformity, class_balance, runs, serial_correlation)
    return chi_squared_tail(
        -2 * sum(log(max(test(token, alphabet), 1e-300)) for test in tests),
        2 * len(tests),
    )


def uniformity(token: str, alphabet: str) -> float:
    """Run Pearson's chi-squared test that all symbols are equally likely."""
    sum_of_squares = sum(count * count for count in Counter(token).values())
    return chi_squared_tail(
        sum_of_squares * len(alphabet) / len(token) - len(token), len(alphabet) - 1
    )


def class_balance(token: str, alphabet: str) -> float:
    """Run a chi-squared test on digit, uppercase and lowercase counts. Has power even on tokens shorter than the alphabet."""
    observed = Counter(map(_class, token))
    class_sizes = Counter(map(_class, alphabet))
    expected = {
        name: len(token) * size / len(alphabet) for name, size in class_sizes.items()
    }
    return chi_squared_tail(
        sum((observed[name] - mean) ** 2 / mean for name, mean in expected.items()),
        len(class_sizes) - 1,
    )


def runs(token: str, alphabet: str) -> float:
    """Run the Wald-Wolfowitz runs test on membership in the alphabet's largest character class."""
    [(largest_class, _)] = Counter(map(_class, alphabet)).most_common(1)
    in_class = [_class(symbol) == largest_class for symbol in token]
    transitions = sum(a != b for a, b in pairwise(in_class))
    mean = 2 * sum(in_class) * (len(token) - sum(in_class)) / len(token)
    variance = mean * (mean - 1) / (len(token) - 1)
    return (
        _two_tailed_p_value((transitions - mean) / sqrt(variance))
        if variance > 0
        else 0.5 ** (len(token) - 1)
    )


def serial_correlation(token: str, alphabet: str) -> float:
    """Test for serial correlation between consecutive symbols (Knuth, TAOCP 3.3.2)."""
    values = [alphabet.index(symbol) for symbol in token]
    n = len(token)
    scaled_variance = n * sum(value * value for value in values) - sum(values) ** 2
    if not scaled_variance:
        return 0.0
    correlation = (
        n * sum(a * b for a, b in pairwise([*values, values[0]])) - sum(values) ** 2
    ) / scaled_variance
    std_dev = sqrt(n * (n - 3) / (n + 1)) / (n - 1)
    return _two_tailed_p_value((correlation + 1 / (n - 1)) / std_dev)


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Return the chi-squared upper-tail probability (survival function) for ``dof`` degrees of freedom."""
    half, is_odd = statistic / 2, dof % 2
    if half <= 0:
        return 1.0
    powers = (i + is_odd / 2 for i in range(dof // 2))
    return min(
        is_odd * erfc(sqrt(half))
        + sum(exp(power * log(half) - half - lgamma(power + 1)) for power in powers),
        1.0,
    )


def _two_tailed_p_value(z_score: float) -> float:
    return erfc(abs(z_score) / sqrt(2))


def _class(symbol: str) -> str:
    return (
        "small"
        if symbol.islower()
        else "capital" if symbol.isupper() else "digit or sign"
    )
