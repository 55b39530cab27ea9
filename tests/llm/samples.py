"""Text generators for synthetic languages, and helpers for checking results."""

from __future__ import annotations

import random

import duckdb
from pyspark.sql import DataFrame

from marketlens import plain_sql

# Language code -> (stop words, syllables used to generate all other words).
LANGUAGES = {
    "aa": ("the of and to in", "th er on an re he ing tion st ble wh nd"),
    "bb": ("der die und zu mit", "sch ein ung ge keit ü pf tz ach lich ver ö"),
    "cc": ("el la que los por", "ción ado rr ñ ue os ja mente í ez ga bo"),
    "dd": ("и в не на что", "ст но ко ра ов ли ть ся пр же ый да"),
}

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def generate_text(seed: object, num_words: int = 120, language: str = "aa") -> str:
    """Generate a single line of text with about ten words per sentence."""
    rng = random.Random(str(seed))
    stop_words, syllables = map(str.split, LANGUAGES[language])

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(stop_words)
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    return " ".join(
        generate_word() + "." * (n % 10 == 9 or n == num_words - 1)
        for n in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: object) -> str:
    """Replace ``num_edits`` randomly chosen words with random tokens."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect one column ordered by ``doc_id``. Structs are returned as tuples."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def assert_matches_reference_sql(
    df: DataFrame, query_name: str, data_dir: str, table_name: str
) -> None:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(table_name)
        expected = conn.sql(plain_sql.statement(query_name))
        assert df.columns == expected.columns
        actual = [tuple(row.asDict(recursive=True).values()) for row in df.collect()]
        assert actual and sorted(actual, key=repr) == sorted(
            expected.fetchall(), key=repr
        )
