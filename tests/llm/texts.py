"""Synthetic texts and helpers for the corpus tests."""

import random

import pyarrow.parquet as pq

from topicflow.session import small_frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "12 345 + 6.78",
    "It's  two   spaces, isn't it?\r\n\tTabbed; and:then!  \n end ",
    "naïve café é é   no-break line é .́ ́x İstanbul ΟΔΟΣ. ß",
    "汉字没有空格。日本語のテキスト、한국어",
    "🙂🙃 👩‍👩‍👧 <|endoftext|> <|startoftext|>x",
    "nul\0byte \x1c\x1f \x7f \x85 x'll.'s ...!!! a,b;c",
    "z" * 5000,
]


def random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with random tokens."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"typo{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark, texts):
    """Build a multi-partition DataFrame from (doc_id, text) pairs, or from texts with ids assigned from 0."""
    rows = texts if texts and isinstance(texts[0], tuple) else enumerate(texts)
    return small_frame(spark, rows, "doc_id bigint, text string").repartition(3)


def with_conflicting_columns(df, *column_names):
    """Add a column whose name needs quoting, plus columns that collide with an operator's output or temporary ones."""
    return df.selectExpr(
        "*", "'kept' AS `odd.name`", *(f"'clash' AS {name}" for name in column_names)
    )


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def read_table_rows(tables, name):
    return pq.read_table(f"{tables.folder}/{name}.parquet").to_pylist()
