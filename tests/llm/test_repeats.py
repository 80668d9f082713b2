import random
from collections import Counter

import duckdb
import pytest

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    ascii_lower,
    generate_text,
    create_df_with_conflicting_columns,
    split_words,
)
from venuelake.llm import repeats


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (repeats.line_dedup, repeats.LINE_DEDUP_SQL),
        (repeats.substring_dedup, repeats.SUBSTRING_DEDUP_SQL),
    ],
    ids=["lines", "passages"],
)
def test_queries_match_reference_sql(spark, data_dir, query, sql):
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    rows = sorted(map(tuple, query(spark, data_dir).collect()))
    assert rows == sorted(conn.execute(sql).fetchall())
    assert 0 < sum(row[2] for row in rows) < sum(row[1] for row in rows)


def test_drops_lines_at_distinct_document_threshold(spark):
    long_text = "\n".join(f"line {i}\nmenu" for i in range(100_000))
    cases = [
        (1, "Menu\nfirst\n\nÉté\ntwice", "first\n\nÉté\ntwice", 1),
        (
            2,
            "second\n \tMENU\r\n\nété\ntwice\ntwice\nÉ A",
            "second\n\nété\ntwice\ntwice",
            2,
        ),
        (
            2,
            "second\n \tMENU\r\n\nété\ntwice\ntwice\nÉ A",
            "second\n\nété\ntwice\ntwice",
            2,
        ),
        (3, "menu", "", 1),
        (3, "same id\nÉ a\n\nété", "same id\n\nété", 1),
        (
            None,
            "menu\nno id\nÉ a\n\N{NO-BREAK SPACE}menu",
            "no id\n\N{NO-BREAK SPACE}menu",
            2,
        ),
        (4, None, "", 0),
        (5, "", "", 0),
        (6, long_text, long_text.replace("\nmenu", ""), 100_000),
    ]
    documents_df = create_df_with_conflicting_columns(
        spark, [case[:2] for case in cases]
    )
    rows = repeats.drop_common_lines(documents_df, min_documents=3).collect()
    assert Counter(
        (row.doc_id, row.text, row.n_lines, row.n_dropped) for row in rows
    ) == Counter(
        (doc_id, cleaned, (text or "").count("\n") + 1, n_dropped)
        for doc_id, text, cleaned, n_dropped in cases
    )
    assert {(row["lines"], row["row"], row["key"]) for row in rows} == {
        ("lines", "row", "key")
    }


def test_common_lines_match_brute_force(spark):
    rng = random.Random(1)

    def generate_line():
        line = rng.choice([str.upper, str.lower])(
            generate_text(int(rng.paretovariate(0.3)), rng.randint(0, 2))
        )
        return rng.choice(["", " ", "\x0b"]) + line + rng.choice(["", "\r"])

    def normalize(line):
        return ascii_lower(line.strip())

    docs = [[generate_line() for _ in range(rng.randint(1, 12))] for _ in range(300)]
    doc_freq = Counter(
        line for lines in docs for line in set(map(normalize, lines)) - {""}
    )
    cleaned_docs = [
        [line for line in lines if doc_freq[normalize(line)] < 10] for lines in docs
    ]
    actual = repeats.drop_common_lines(
        spark.createDataFrame(enumerate(map("\n".join, docs)), DOCUMENT_SCHEMA)
    ).collect()
    expected = [
        ("\n".join(cleaned), len(lines), len(lines) - len(cleaned))
        for lines, cleaned in zip(docs, cleaned_docs)
    ]
    assert [row[1:] for row in sorted(actual)] == expected and {9, 10} <= set(
        doc_freq.values()
    )


def brute_force_removal(rows, window_size):
    docs = [split_words(text) for _, text in rows]
    doc_ngrams = [
        [tuple(words[i : i + window_size]) for i in range(len(words) - window_size + 1)]
        for words in docs
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, docs, doc_ngrams):
        removed = {
            i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(start, start + window_size)
        }
        starts = sorted(i for i in removed if i - 1 not in removed)
        stops = sorted({i + 1 for i in removed} - removed)
        cleaned_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        yield doc_id, len(words), len(removed), tuple(zip(starts, stops)), cleaned_text


@pytest.mark.parametrize("shard_bytes", [2**23, 2**16])
def test_repeated_passages_match_brute_force(spark, shard_bytes):
    passage_a = generate_text(1, 6)
    passage_b = generate_text(2, 9)
    rows = [
        (1, f"{generate_text(3, 20)} {passage_a} {passage_b} {generate_text(4, 3)}"),
        (2, f"\t{passage_b}\n"),
        (
            -3,
            f"{generate_text(5, 2)}  {passage_a}\x0b{generate_text(6, 10)} {passage_b}",
        ),
        (4, passage_a.upper()),
        (5, " ".join(passage_a.split()[:3])),
        (6, " ".join(passage_a.split()[3:])),
        (7, "la " * 7),
        (8, "do " * 6),
        (9, generate_text(7, 8)),
        (9, generate_text(7, 8)),
        (None, f"{passage_a} end"),
        (10, None),
        (11, " \n"),
        (12, f"{generate_text(8, 200_000)} {passage_b}"),
        *[
            (100 + i, f"{generate_text(100 + i, 4)} {generate_text(9, 7)}")
            for i in range(300)
        ],
    ]
    actual = repeats.remove_repeated_passages(
        create_df_with_conflicting_columns(spark, rows), 6, shard_bytes
    ).collect()
    assert Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(map(tuple, row.spans)), row.text)
        for row in actual
    ) == Counter(brute_force_removal(rows, 6))


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], DOCUMENT_SCHEMA)
    assert (
        repeats.drop_common_lines(empty_df).collect()
        == repeats.remove_repeated_passages(empty_df).collect()
        == []
    )
