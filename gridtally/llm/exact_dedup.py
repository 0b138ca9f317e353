"""Exact deduplication that tolerates heavy skew, such as one text making up much of the corpus.

Duplicates are aggregated in three stages: within each partition, within each salted digest group,
and across salts. Every stage groups by the full text, so the digest only partitions rows and never
determines equality. A text with a unique digest has no duplicates and skips the aggregation.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lit,
    sha2,
    spark_partition_id,
    struct,
    when,
)

from gridtally.llm.frames import (
    filter_by_ids,
    semi_join_docs,
    text_key,
    select_texts,
    text_or_empty,
    anti_join_docs,
)
from gridtally.operators.joins import attach
from gridtally.storage import materialize


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the text as lowercase hex."""
    return sha2(text, 256)


def aggregate_duplicates(df: DataFrame, salts: int) -> DataFrame:
    """Return one row per `digest` and `text`, with `keep_id` (the largest id) and `group_size`.

    Each partition has a single salt, so map-side partial aggregation emits one row per text and
    partition. The second aggregation then receives at most `salts` rows per text.
    """
    partial_agg_df = (
        df.withColumn("salt", spark_partition_id() % salts)
        .groupBy("digest", "salt", "text")
        .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
    )
    return (
        partial_agg_df.repartition("digest")
        .groupBy("digest", "text")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    )


def copy_groups(
    docs: DataFrame, salts: int = 256, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Assign each row to its group of exact duplicates, marking the largest `doc_id` as kept.

    Returns `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and `text_key` for every input row,
    so empty input returns no rows. Texts are compared without truncation or normalization, except
    that null equals the empty string. Repeated rows each count toward `group_size` and get the same
    result. A null `doc_id` ranks last and is kept only if its group has no non-null id.
    """
    texts_df = select_texts(docs).withColumns(
        {"digest": digest(col("text")), "text_key": text_key()}
    )
    digests_df = materialize(texts_df.drop("text"), "digests")
    duplicate_digests_df = (
        digests_df.groupBy("digest").count().filter("count > 1").select("digest")
    )
    candidates_df = filter_by_ids(
        texts_df, attach(digests_df, duplicate_digests_df, ["digest"], "left_semi")
    )

    has_collision = count("*").over(Window.partitionBy("digest")) > 1
    groups_df = materialize(
        aggregate_duplicates(candidates_df, salts).withColumn(
            "text", when(has_collision, col("text"))
        ),
        "copy-groups",
    )
    collisions_df = groups_df.filter("text IS NOT NULL").select(
        "digest", lit(True).alias("collides")
    )
    if collisions_df.isEmpty():
        joined_df = attach(digests_df, groups_df.drop("text"), ["digest"], "left")
    else:
        # Rows with a digest collision need the full text in the join key to find their group.
        digests_df = attach(texts_df, collisions_df.distinct(), ["digest"], "left")
        digests_df = digests_df.withColumn("text", when(col("collides"), col("text")))
        joined_df = attach(digests_df, groups_df, ["digest", "text"], "left")

    keep_id = coalesce("keep_id", "doc_id")
    return joined_df.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        "digest",
        "text_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest `doc_id`. Ties break arbitrarily."""
    duplicates_df = materialize(copy_groups(docs).filter("group_size > 1"), "copies")
    ties_df = (
        duplicates_df.filter("kept")
        .groupBy("doc_id", "text_key")
        .count()
        .filter("count > 1")
    )
    to_drop_df = duplicates_df.filter("NOT kept").select("doc_id", "text_key")
    if ties_df.isEmpty():
        return anti_join_docs(docs, to_drop_df)
    deduplicated_ties_df = (
        semi_join_docs(docs, ties_df)
        .groupBy(text_or_empty())
        .agg(first(struct("*")).alias("row"))
        .select("row.*")
    )
    return anti_join_docs(docs, to_drop_df.union(ties_df.drop("count"))).union(
        deduplicated_ties_df
    )
