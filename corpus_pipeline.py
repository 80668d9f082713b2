"""Convert raw documents to training tokens: filter by quality, remove boilerplate, deduplicate, decontaminate, encode.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages except
the last preserve the input columns, regardless of their names, and empty input produces empty output.
Every stage loads full texts, so each task needs memory of about 20 times the size of the longest text.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from venuelake.llm.corpus import freeing_shuffles
from venuelake.llm.decontamination import find_contamination
from venuelake.llm.near_duplicates import near_duplicate_groups
from venuelake.llm.quality import quality_score, train_classifier
from venuelake.llm.repeats import drop_common_lines
from venuelake.llm.tokenizer import encode, read_ranks
from venuelake.sources.workspace import materialize, materialize_step, release


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.3. Null text is scored as empty, and duplicate rows score the same.

    The labels refer to the documents in ``sf_dir``, so the classifier is trained on those, excluding a 20% holdout.
    """
    labelled_docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = train_classifier(
        labelled_docs, labels.filter(crc32(col("doc_id").cast("string")) % 5 != 0)
    )
    return docs.filter(quality_score(model, col("text")) >= 0.3)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in at least ten documents and recompute ``n_chars``.

    Documents reduced to whitespace by this removal are dropped. Null text is kept as an empty string. Duplicate rows
    count as one document but are not deduplicated in the output.
    """
    # Pack the input columns into a struct to avoid name collisions with the count columns drop_common_lines adds.
    packed_row = struct("*").withField("text", lit(""))
    cleaned = drop_common_lines(
        docs.select("doc_id", "text", packed_row.alias("row")), min_documents=10
    )
    row = (
        col("row")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("long"))
    )
    was_all_boilerplate = (col("n_dropped") > 0) & ~col("text").rlike(r"\S")
    return cleaned.filter(~was_all_boilerplate).select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate group (at least 80% similarity on 5-word shingles).

    Rows with no words or a null ID are not grouped and are kept. Rows with the same ID and text are deduplicated.
    """
    groups = near_duplicate_groups(docs, shingle_words=5, min_percent=80)
    duplicate_ids = groups.filter(col("doc_id") != col("component_id")).select("doc_id")
    return (
        docs.select(
            "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
        )
        .join(duplicate_ids, "doc_id", "left_anti")
        .dropDuplicates(["doc_id", "text_hash"])
        .select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, or contained one before boilerplate removal.

    Boilerplate removal strips the inner lines of widely quoted items, so each row is also checked using the original
    text for its ID in ``sf_dir``, provided all its lines appear in that text. Rows with null text are kept, rows
    with a null ID are checked on their current text only, and duplicate rows are either all kept or all dropped.
    """
    texts = docs.select("doc_id", "text")
    originals = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = find_contamination(texts.union(originals), benchmark).select(
        col("doc_id").alias("leak_id"), "text_hash"
    )
    is_leak = col("doc_id").eqNullSafe(col("leak_id")) & (
        xxhash64("text") == col("text_hash")
    )

    line_hashes = transform(split("text", "\n"), lambda line: xxhash64(line))
    leaked_originals = originals.join(leaks, is_leak, "left_semi").select(
        "doc_id", line_hashes.alias("old_lines")
    )
    derived_leaks = (
        texts.join(leaks, col("doc_id") == col("leak_id"), "left_semi")
        .select(
            "doc_id", xxhash64("text").alias("text_hash"), line_hashes.alias("lines")
        )
        .join(leaked_originals, "doc_id")
        .filter(size(array_except("lines", "old_lines")) == 0)
    )
    drop_keys = materialize(
        leaks.union(derived_leaks.select("doc_id", "text_hash")).distinct()
    )
    join_cond = docs["doc_id"].eqNullSafe(drop_keys["leak_id"]) & (
        xxhash64(docs["text"]) == drop_keys["text_hash"]
    )
    return docs.join(drop_keys, join_cond, "left_anti")


def tokenize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each row's token IDs, with SHA-256 digests of the IDs and of the decoded bytes.

    Null text produces no tokens, and duplicate rows are encoded separately.
    """
    ranks = read_ranks(
        os.path.join(
            tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"
        )
    )
    return encode(docs, ranks, decoded=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_boilerplate),
    ("jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet on shared storage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with freeing_shuffles(spark):
        for stage_index, (_, stage) in enumerate(STAGES):
            previous_docs, docs = docs, materialize_step(stage, spark, docs, sf_dir)
            if stage_index:
                release(previous_docs)
    return docs
