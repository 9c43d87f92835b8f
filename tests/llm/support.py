"""Helpers for building small document tables. All generated text is synthetic."""

import random
import re
import string

import pyarrow.parquet as pq

from tests.support import create_df

DOCUMENTS = "doc_id long, text string"
PAGES = "page_id long, url string, html string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row row_key text_key count size spans kept score label host page ids set".split()
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed, n_words):
    """Generate random text that shares no phrases with text from other seeds."""
    rng = random.Random(seed)
    letters = "abcdefghiklmnoprstué"
    words = ("".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(n_words))
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words((text or "").translate(_ASCII_LOWER))


def edge_case_documents():
    """Return rows covering nulls, empty and very long texts, duplicates, and an ID with two texts."""
    shared_text = random_text("shared", 40)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\r "),
        (4, shared_text),
        (5, shared_text),
        (5, shared_text),
        (6, random_text("first", 30)),
        (6, shared_text.upper()),
        (None, shared_text),
        (None, None),
        (-7, "one"),
        (
            8,
            "nul\0byte\N{NO-BREAK SPACE}ΟΔΟΣ 日本語 🙂 <|endoftext|> a|b\nline\nline\n \n \nline\r",
        ),
        (9, "ab " * 400),
        (2**62, random_text("long", 120_000) + " " + shared_text),
    ]


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def create_documents_df(spark, rows):
    """Create a documents DataFrame with extra columns to expose column name collisions."""
    return with_conflicting_columns(create_df(spark, rows, DOCUMENTS))


def read_sample_rows(sample_dir, table_name, *columns):
    arrow_table = pq.read_table(
        f"{sample_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))
