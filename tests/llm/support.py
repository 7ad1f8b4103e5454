"""Synthetic test data and reference implementations shared by the LLM operator tests."""

import re
from itertools import combinations
from random import Random

from tests.support import make_df

DOCUMENT_COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}
SYLLABLES = "ba be di fo ga hu ka le mi no pa re si to vu wa é ñu".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "a",
    "A  b",
    "ÉÀ b c\x00d 😀 \x1c\x85",
    "a b " * 40,
]


def generate_text(seed, num_words=200):
    """Generate sentences of synthetic words, with a few sentences per line."""
    rng = Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    delimited_words = (
        word + rng.choices([" ", ". ", ".\n"], [30, 3, 1])[0] for word in words
    )
    return "".join(delimited_words).strip()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts):
    """Build a documents DataFrame, using each text's index as its ID. Tuples are complete rows."""
    rows = [
        item if isinstance(item, tuple) else (i, item, "en", "web")
        for i, item in enumerate(texts)
    ]
    return make_df(spark, rows, **DOCUMENT_COLUMNS)


def with_conflicting_columns(df, *names):
    """Add a dotted column name and columns that collide with an operator's internal names."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in ("dotted.name", *names))
    )


def brute_force_components(items, is_linked):
    """Return the lowest index in each item's connected component by checking every pair."""
    roots = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if roots[i] != roots[j] and is_linked(items[i], items[j]):
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return roots


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(df)
    )
