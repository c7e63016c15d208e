"""Small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql.functions import lit

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    row text_hash key count size tokens template fingerprint component_id copies n_rows score kept start block
    pattern digest record original outcomes col _salt a.b
""".split()


def make_random_text(seed, n_words, vocabulary=2_000):
    rng = random.Random(seed)
    return " ".join(_make_word(rng.randrange(vocabulary)) for _ in range(n_words))


def _make_word(word_id):
    return "w" + "".join("abcdefghij"[int(digit)] for digit in str(word_id))


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_ROWS = [
    (901, None, None, None),
    (902, "", "en", "web"),
    (903, " \t\r\n\x0b\x0c ", "en", None),
    (904, "ÉCOLE École école 東京 😀 \x00 İ ß x\x85y\x1cz", None, "books"),
    (905, make_random_text("long", 30_000), "en", "web"),
    (906, make_random_text("twice", 40), "en", "web"),
    (906, make_random_text("twice", 40), "en", "web"),
    (None, make_random_text("no id", 40), "en", "books"),
    (-(2**63), "one", "en", ""),
    (2**63 - 1, "two words", "en", ""),
]


def documents(spark, rows):
    """Build a documents DataFrame. Rows with only doc_id and text get a default lang and source."""
    return table(spark, DOCUMENTS_SCHEMA, [(*row, "en", "web")[:4] for row in rows])


def with_conflicting_columns(df):
    return df.select(
        "*",
        *[
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ],
    )


def row_multiset(df, *columns):
    """Count the occurrences of each distinct row over ``columns``."""
    return Counter(map(tuple, df.select(*columns).collect()))
