import hashlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    edited,
    generate_text,
    read_sample_texts,
    create_df_with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, data_dir, tmp_path):
    high_quality_ids = {
        row["doc_id"]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
        if row["quality"]
    }
    items = [text for _, text in read_sample_texts(data_dir, "benchmark")]
    texts_by_prefix = {
        text[:300]: text
        for doc_id, text in read_sample_texts(data_dir)
        if doc_id in high_quality_ids and len(text or "") > 1500
    }
    clean_texts = [
        text
        for text in texts_by_prefix.values()
        if not any(item in text for item in items)
    ]
    # Mix high-quality sample texts with synthetic spam, boilerplate, duplicates and benchmark contamination.
    rows = [(i, f"{clean_texts[i]}\nShared footer.") for i in range(10)]
    rows += [
        (10, "BUY!! NOW!! " * 20_000),
        (11, clean_texts[0]),
        (12, edited(clean_texts[1], 1, 1)),
        rows[2],
    ]
    rows += [
        (13, f"{clean_texts[10]} {items[0]}"),
        (None, clean_texts[11]),
        (14, None),
        (15, ""),
        (16, "Shared footer.\n"),
    ]
    # A single line covering less than half of a benchmark item does not count as contamination.
    line = next(
        line
        for item in items
        for line in item.splitlines()
        if 13 <= len(line.split()) < len(item.split()) / 2
    )
    rows += [(17, f"{clean_texts[12]} {line}")]
    documents_df = create_df_with_conflicting_columns(
        spark, [(*row, None, "src", len(row[1] or "")) for row in rows], SCHEMA
    )

    columns = documents_df.columns
    id_counts_by_stage = [Counter(doc_id for doc_id, _ in rows)]
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.columns == columns
        stage(spark, documents_df, data_dir).write.parquet(f"{tmp_path}/{name}")
        stage_input_df, documents_df = documents_df, spark.read.parquet(
            f"{tmp_path}/{name}"
        )
        id_counts_by_stage.append(
            Counter(row.doc_id for row in documents_df.select("doc_id").collect())
        )
    dropped_ids = [
        set(before - after) - {14, 15}
        for before, after in zip(id_counts_by_stage, id_counts_by_stage[1:])
    ]
    assert dropped_ids == [{10}, {16}, {2, 11, 12}, {13}, set()]

    digests = dict(documents_df.select("doc_id", "decoded_sha256").collect())
    for row in stage_input_df.collect():
        assert (
            "footer" not in row.text
            and row.n_chars == len(row.text)
            and list(row[5:]) == CONFLICTING_COLUMNS
        )
        assert digests[row.doc_id] == hashlib.sha256(row.text.encode()).hexdigest()


def write_synthetic_corpus(spark, output_dir, texts: list[str], benchmark_item: str):
    documents_df = spark.createDataFrame(
        [(i, text, None, None, len(text)) for i, text in enumerate(texts)], SCHEMA
    )
    documents_df.write.parquet(f"{output_dir}/documents.parquet")
    spark.createDataFrame(
        [(1, benchmark_item)], "item_id long, text string"
    ).write.parquet(f"{output_dir}/benchmark.parquet")
    return documents_df


@pytest.mark.parametrize(("n_quotes", "before_item"), [(9, " "), (10, " "), (10, "\n")])
def test_detects_item_with_short_first_and_last_lines_regardless_of_quote_count(
    spark, tmp_path, n_quotes, before_item
):
    item = "\n".join(
        ["```", generate_text(2, 20), generate_text(3, 10), "None of the above"]
    )
    texts = [f"{generate_text(5, 200)}\nNone of the above\n{generate_text(6, 200)}"]
    texts += [
        f"{generate_text(10 + i, 30)}{before_item}{item} {generate_text(30 + i, 30)}"
        for i in range(n_quotes)
    ]
    cleaned_df = corpus_pipeline.drop_boilerplate(
        spark, write_synthetic_corpus(spark, tmp_path, texts, item), str(tmp_path)
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.drop_contaminated(
            spark, cleaned_df, str(tmp_path)
        ).collect()
    ] == [0]


def test_final_stages_handle_long_texts_duplicate_rows_and_reused_ids(spark, tmp_path):
    item = generate_text(1, 30)
    long_text = generate_text(2, 200_000)
    write_synthetic_corpus(spark, tmp_path, [item], item)
    texts = [
        (0, "another text"),
        (1, long_text),
        (2, f"{long_text} {item}"),
        (3, "twice"),
        (3, "twice"),
    ]
    documents_df = spark.createDataFrame(
        [(*row, None, None, 0) for row in [*texts, (4, item), (4, item)]], SCHEMA
    )
    stage_outputs = [
        stage(spark, documents_df, str(tmp_path)).select("doc_id").collect()
        for _, stage in corpus_pipeline.STAGES[2:]
    ]
    assert [sorted(row.doc_id for row in rows) for rows in stage_outputs] == [
        [0, 1, 3, 4],
        [0, 1, 3, 3],
        [0, 1, 2, 3, 3, 4, 4],
    ]


def test_removes_boilerplate_from_200_000_lines_in_linear_time(spark, small_data_dir):
    unique_lines = [f"line {i}" for i in range(100_000)]
    rows = [(i, "Menu", None, None, 4) for i in range(9)] + [
        (9, "\nMenu\n".join(unique_lines), None, None, 0)
    ]
    actual = corpus_pipeline.drop_boilerplate(
        spark, spark.createDataFrame(rows, SCHEMA), small_data_dir
    ).collect()
    assert [(row.doc_id, row.text) for row in actual] == [(9, "\n".join(unique_lines))]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stages_handle_empty_input_and_all_null_row(spark, small_data_dir, stage):
    assert (
        stage(spark, spark.createDataFrame([], SCHEMA), small_data_dir).collect() == []
    )
    rows = stage(
        spark, spark.createDataFrame([(None,) * 5], SCHEMA).coalesce(1), small_data_dir
    ).collect()
    assert len(rows) == 1 or stage is corpus_pipeline.keep_good_quality


def test_pipeline_retains_most_high_quality_and_few_low_quality_documents(
    spark, data_dir
):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }
    rows = corpus_pipeline.run(spark, data_dir).drop("token_ids").collect()
    output_label_counts = Counter(labels.get(row.doc_id) for row in rows)
    input_label_counts = Counter(labels.values())
    assert (
        output_label_counts[1] > 0.75 * input_label_counts[1]
        and output_label_counts[0] < 0.05 * input_label_counts[0]
    )
    assert (
        max(Counter(row.decoded_sha256 for row in rows if row.n_tokens).values()) == 1
    )
