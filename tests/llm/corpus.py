"""Small synthetic corpora and helpers for the corpus operator tests."""

import itertools
import random

from pyspark.sql import functions as F

from tests.support import make_df

SYLLABLES = {
    "aa": ["th", "er", "ing", "wh", "ea"],
    "bb": ["sch", "ü", "keit", "pf", "ung"],
    "cc": ["ж", "ов", "ка", "ни", "я"],
}

# Names of the operators' output and intermediate columns, plus names that need careful quoting.
CONFLICTING_COLUMNS = """
    ids word position count tokens piece start length offset sequence_id score predicted lang_pred
    secrets shard slot signatures fingerprint component_id node key label id vector part layout
    turns formatted _lane _before _number _piece _slot _document _rare_ids _copy _record _leaves
    _node a.b
""".split()


def prose(seed, words=60, language="aa"):
    rng = random.Random(seed)

    def generate_word():
        if language == "aa" and rng.random() < 0.3:
            return rng.choice(["the", "of", "and"])
        return "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))

    return " ".join(generate_word() for _ in range(words))


LONG_TEXT = prose("long", 160_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "1234 !?"),
    (5, LONG_TEXT),
    (6, prose(6)),
    (6, prose(6)),
    (7, prose(6)),
    (None, prose(8)),
    (-(2**63), "x"),
    (2**63 - 1, "日本語 🛫\0"),
]


def documents(spark, rows):
    return make_df(spark, rows, doc_id="bigint", text="string")


def make_numbered_documents(spark, texts):
    return documents(spark, list(enumerate(texts)))


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def assert_passed_through(result_df, *overwritten_columns):
    """Assert that column names are unique and extra columns are unchanged unless overwritten."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    passthrough_columns = [
        f"`{name}`" for name in CONFLICTING_COLUMNS if name not in overwritten_columns
    ]
    assert set(result_df.select(passthrough_columns).first()) == {"mine"}


def brute_force_components(items, has_edge):
    """Label each item with the lowest index in its connected component by comparing all pairs."""
    labels = list(range(len(items)))
    for a, b in itertools.combinations(range(len(items)), 2):
        if labels[a] != labels[b] and has_edge(items[a], items[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels
