"""Small test corpora and a plain-Python reference word tokenizer. All text here is synthetic."""

import random
import re

import pyarrow.parquet as pq

DOCUMENT_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "shard row lines key position count words shingles digest size score sequence text_hash n_lines".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, n_words: int) -> str:
    """Generate a text of random words. Texts from different seeds have no passages in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(2, 7)))
        for _ in range(n_words)
    )


def edited(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def create_df_with_conflicting_columns(spark, rows, schema: str = DOCUMENT_SCHEMA):
    extra_ddl = "".join(f", {name} string" for name in CONFLICTING_COLUMNS)
    return spark.createDataFrame(
        [(*row, *CONFLICTING_COLUMNS) for row in rows], schema + extra_ddl
    )


def read_sample_texts(data_dir: str, table: str = "documents") -> list[tuple[int, str]]:
    rows = pq.read_table(f"{data_dir}/{table}.parquet")
    return list(zip(rows[0].to_pylist(), rows["text"].to_pylist()))
