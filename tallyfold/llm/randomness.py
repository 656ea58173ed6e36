"""Statistical tests of whether a string was drawn at random from its encoding's alphabet.

Each test returns a p-value: the probability that a random string gives a result at least as
extreme.
"""

import math
import string
from collections import Counter
from itertools import pairwise

# The character classes of each encoding, narrowest encoding first.
ENCODINGS = {
    "hex": (string.digits, "abcdef"),
    "upper_hex": (string.digits, "ABCDEF"),
    "base32": ("234567", string.ascii_uppercase),
    "lower_base32": ("234567", string.ascii_lowercase),
    "base36": (string.digits, string.ascii_lowercase),
    "upper_base36": (string.digits, string.ascii_uppercase),
    "base62": (string.digits, string.ascii_uppercase, string.ascii_lowercase),
    "base64": (string.digits + "+/", string.ascii_uppercase, string.ascii_lowercase),
    "url_base64": (
        string.digits + "-_",
        string.ascii_uppercase,
        string.ascii_lowercase,
    ),
}
_ALPHABETS = {name: frozenset("".join(classes)) for name, classes in ENCODINGS.items()}


def infer_encoding(token: str) -> str | None:
    """Return the narrowest encoding that contains all of the token's characters, or None."""
    chars = set(token)
    return next(
        (name for name, alphabet in _ALPHABETS.items() if chars <= alphabet), None
    )


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Evaluate the chi-squared survival function with ``dof`` degrees of freedom."""
    half = statistic / 2
    if half <= 0:
        return 1.0
    shapes = (k / 2 for k in range(dof % 2, dof, 2))
    tail = sum(
        math.exp(shape * math.log(half) - half - math.lgamma(shape + 1))
        for shape in shapes
    )
    return min(tail + math.erfc(math.sqrt(half)) * (dof % 2), 1.0)


def uniformity_test(token: str, char_classes: tuple[str, ...]) -> tuple[float, float]:
    """Return chi-squared p-values for uniformity between and within the character classes.

    The two statistics sum to that of the whole alphabet. Testing them separately detects short
    strings with too few digits or capitals, which the combined statistic would mask.
    """
    alphabet_size = sum(map(len, char_classes))
    counts = Counter(token)
    expected = len(token) / alphabet_size
    total_stat = sum(count**2 for count in counts.values()) / expected - len(token)
    class_terms = (
        sum(counts[char] for char in chars) ** 2 / len(chars) for chars in char_classes
    )
    between_stat = sum(class_terms) / expected - len(token)
    return (
        chi_squared_tail(between_stat, len(char_classes) - 1),
        chi_squared_tail(total_stat - between_stat, alphabet_size - len(char_classes)),
    )


def runs_test(values: list[float]) -> float:
    """Test whether zero-centred values change sign in about half of all consecutive pairs."""
    num_pairs = len(values) - 1
    sign_changes = sum(prev * curr < 0 for prev, curr in pairwise(values))
    return chi_squared_tail((2 * sign_changes - num_pairs) ** 2 / num_pairs, 1)


def serial_correlation_test(values: list[float], variance: float) -> float:
    """Test zero-centred values of known variance for lag-1 autocorrelation."""
    lag_product_sum = sum(prev * curr for prev, curr in pairwise(values))
    return chi_squared_tail((lag_product_sum / variance) ** 2 / (len(values) - 1), 1)


def randomness_p_value(token: str, encoding: str) -> float:
    """Combine all tests' p-values with Fisher's method, for a token of two or more characters.

    Fisher's method assumes independent tests. The runs and serial correlation tests both measure
    character order and tend to agree, so they are first merged with a Bonferroni correction
    (twice the lower p-value).
    """
    alphabet = "".join(ENCODINGS[encoding])
    values = [alphabet.index(char) - (len(alphabet) - 1) / 2 for char in token]
    order_pvals = runs_test(values), serial_correlation_test(
        values, (len(alphabet) ** 2 - 1) / 12
    )
    pvals = (
        *uniformity_test(token, ENCODINGS[encoding]),
        min(2 * min(order_pvals), 1.0),
    )
    if not all(pvals):
        return 0.0
    return chi_squared_tail(-2 * sum(map(math.log, pvals)), 2 * len(pvals))
