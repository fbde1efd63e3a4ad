"""Small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq

DOCUMENT_SCHEMA = "doc_id long, text string"

# Synthetic edge cases: null, blank, unusual whitespace, non-Latin scripts, control characters and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Leading and trailing  \r\n",
    "no\u00a0break\u2003em space \x1c separator \x00 null \x85 next",
    "Ünïcödé ΣΊΣΥΦΟΣ e\u0301 \u0301mark 漢字 かな 😀😀 İstanbul",
    "it's ~ a~b <|endoftext|> <|ENDOFTEXT|> 12345 ... !!!",
    "1234 5678 --- $$$",
]


def generate_words(
    rng: random.Random, count: int, syllables="ba de fi go hu ka le mi no pu ra se"
) -> list:
    parts = syllables.split()
    return ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng: random.Random, count: int) -> str:
    return " ".join(generate_words(rng, count))


def apply_random_edits(rng: random.Random, words: list, n_edits: int) -> list:
    """Return an edited copy of the words. Each edit replaces a random word with zero to two generated words."""
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = generate_words(
            rng, rng.randint(len(words) == 1, 2)
        )
    return words


def assign_ids(texts, seed=0) -> list[tuple]:
    """Return (id, text) pairs with unique random IDs, which are unordered and may be negative."""
    return list(
        zip(random.Random(seed).sample(range(-20, 5 * len(texts)), len(texts)), texts)
    )


def make_corpus_df(spark, rows, schema=DOCUMENT_SCHEMA, partitions=3):
    return spark.createDataFrame(rows, schema).coalesce(partitions)


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
