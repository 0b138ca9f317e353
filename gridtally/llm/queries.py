"""Predefined queries, each applying one operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, expr, octet_length, sha2, size

from gridtally.llm import (
    class_lm,
    decontamination,
    exact_dedup,
    language_id,
    line_dedup,
    near_dedup,
    pieces,
    pii,
    tables,
    url_filter,
    warc,
)
from gridtally.storage import new_scratch_path

# URL filter rules as (verdict, host, path) tuples.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def _is_in_fold(fold: int, num_folds: int) -> Column:
    """Check whether CRC-32 of `doc_id` modulo `num_folds` is `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id of the document to keep."""
    return exact_dedup.copy_groups(tables.read_documents(spark, data_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", col("digest").alias("text_sha256")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's longest matching URL rule and whether the page is allowed."""
    rules_df = url_filter.create_rule_table(spark, URL_RULES)
    return url_filter.classify_urls(tables.read_pages(spark, data_dir), rules_df)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based language model, holding out one of seven folds."""
    scores_df = class_lm.score_texts(
        tables.read_documents(spark, data_dir), training=~_is_in_fold(2, 7)
    )
    return scores_df.select(
        "doc_id", (~col("is_training")).alias("held_out"), *scores_df.columns[2:]
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read them back."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(tables.read_pages(spark, data_dir), archive_dir)
    records_df = (
        warc.read_archives(spark, archive_dir)
        .withColumn("payload_bytes", octet_length("payload").cast("long"))
        .drop("payload", "url", "file")
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    return warc.resolve_revisits(records_df, payload_cols).select(
        "page_id", *payload_cols, "record_type", "refers_to", "n_segments", "status"
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four best segmentations and whether the best decodes losslessly."""
    return pieces.encode(
        tables.read_documents(spark, data_dir), pieces.PieceModel.load()
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a hash of its pattern matches."""

    def format_spans(col_name: str) -> Column:
        return expr(
            f"array_join(transform({col_name}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
        )

    docs_df = tables.read_documents(spark, data_dir)
    pii_df = pii.detect_pii(docs_df, pii.fit_to_patterns(docs_df))
    count_exprs = [
        f"bigint(size(filter(base, s -> s.kind = '{kind}'))) n_{kind}"
        for kind in pii.PII_KINDS
    ]
    return pii_df.withColumn(
        "base", F.filter("spans", lambda span: span["by_pattern"])
    ).select(
        "doc_id",
        *map(expr, count_exprs),
        sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component of near-duplicates."""
    return near_dedup.near_copy_groups(tables.read_documents(spark, data_dir)).drop(
        "text_key"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in ten or more documents; return line counts and a hash of the rest."""
    docs_df = tables.read_documents(spark, data_dir)
    index = line_dedup.LineIndex(spark, new_scratch_path(spark, "line-index"))
    index.insert(docs_df)
    return index.clean(docs_df).select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination by overlapping words and matched items."""
    overlap_df = decontamination.measure_contamination(
        tables.read_documents(spark, data_dir), tables.read_benchmark(spark, data_dir)
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds from training."""
    docs_df = tables.read_documents(spark, data_dir)
    is_held_out = _is_in_fold(0, 5)
    return language_id.identify_languages(
        docs_df, language_id.fit(docs_df.filter(~is_held_out))
    ).select("doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
