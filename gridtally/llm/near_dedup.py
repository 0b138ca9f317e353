"""Cluster near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Documents with identical sets are deduplicated first, so exact duplicates add no further cost.
2. An LSH forest generates a few candidate pairs per document. These are verified on the full sets,
   and the resulting edges are grouped into connected components.
3. A dense region of the forest may still contain several components. Its documents go through an
   exact similarity join with prefix and positional filtering (Xiao et al., 2008), restricted to
   cross-component pairs. The few pairs that pass are also verified.

This finds every match between documents that share a region while avoiding an all-pairs comparison
within large clusters.
"""

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    least,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from gridtally.llm.batches import (
    build_list_array,
    counts_to_offsets,
    find_run_starts,
    split_text_batches,
)
from gridtally.llm.frames import (
    limit_batch_bytes,
    filter_by_ids,
    text_key,
    select_texts,
    anti_join_docs,
)
from gridtally.llm.lsh_forest import LshForest, search
from gridtally.llm.words import Words, hash_ngrams
from gridtally.operators.components import find_connected_components
from gridtally.operators.joins import attach
from gridtally.storage import materialize

# Approximate upper bound on the total shingles in each block of pairs being verified.
_BLOCK_SHINGLES = 1_000_000
_EDGE_SCHEMA = pa.schema({"high": pa.int64(), "low": pa.int64()})


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match two texts if the Jaccard similarity of their shingle sets is at least `percent`%."""

    shingle_words: int = 5
    percent: int = 75

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        words = Words.cut(texts)
        hashes = words.hashes()
        shingles = hash_ngrams(hashes, self.shingle_words)
        shingle_sets = []
        for start, stop in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
            if stop - start < self.shingle_words:
                shingle_sets.append(
                    hash_ngrams(hashes[start:stop], max(stop - start, 1))
                )
            else:
                doc_shingles = np.sort(shingles[start : stop - self.shingle_words + 1])
                shingle_sets.append(doc_shingles[find_run_starts(doc_shingles)])
        return shingle_sets

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two shingle sets meet the similarity threshold."""
        merged = np.sort(np.concatenate([left, right]))
        overlap = np.count_nonzero(merged[1:] == merged[:-1])
        return overlap > 0 and 100 * overlap >= self.percent * (len(merged) - overlap)

    def allows(self, overlap: Column, left_size: Column, right_size: Column) -> Column:
        """Return whether sets of these sizes meet the threshold with `overlap` common shingles."""
        return 100 * overlap >= self.percent * (left_size + right_size - overlap)


def _compute_sketches(
    texts_df: DataFrame, likeness: JaccardSimilarity, forest: LshForest
) -> DataFrame:
    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            shingle_sets = likeness.sets(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_key": batch["text_key"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "set_digest": [
                        hashlib.blake2b(shingles, digest_size=16).digest()
                        for shingles in shingle_sets
                    ],
                    **forest.labels(shingle_sets),
                }
            )

    return texts_df.withColumn("text_key", text_key()).mapInArrow(
        sketch_batches,
        "doc_id long, text_key long, n_shingles long, set_digest binary, "
        "region array<long>, tail array<long>",
    )


def _verify_block(
    likeness: JaccardSimilarity, pairs: pa.Table, docs: pa.Table
) -> pa.Table:
    """Verify a block of pairs and use union-find to map each document to its smallest connected id."""
    sets_by_id = defaultdict(list)
    for batch in split_text_batches(docs.to_batches()):
        for doc_id, shingles in zip(
            batch["doc_id"].to_pylist(), likeness.sets(batch["text"])
        ):
            sets_by_id[doc_id].append(shingles)

    parents = {}

    def find_root(node: int) -> int:
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    for batch in pairs.to_batches():
        for high, low in zip(batch["high"].to_pylist(), batch["low"].to_pylist()):
            roots = find_root(high), find_root(low)
            matches = (
                likeness.links(left, right)
                for left in sets_by_id[high]
                for right in sets_by_id[low]
            )
            if roots[0] != roots[1] and any(matches):
                parents[max(roots)] = min(roots)
    return pa.table(
        [list(parents), [find_root(node) for node in parents]], schema=_EDGE_SCHEMA
    )


def _materialize_candidate_pairs(
    candidates: DataFrame, likeness: JaccardSimilarity
) -> DataFrame:
    """Materialize the distinct pairs that pass the length filter as `high`, `low` and `shingles`."""
    sizes = col("n_shingles"), col("partner_shingles")
    pairs = candidates.filter(likeness.allows(least(*sizes), *sizes)).selectExpr(
        "greatest(doc_id, partner) AS high",
        "least(doc_id, partner) AS low",
        "n_shingles + partner_shingles AS shingles",
    )
    return materialize(pairs.filter("high != low").distinct(), "candidates")


def _verify_pairs(
    pairs: DataFrame, texts_df: DataFrame, likeness: JaccardSimilarity, *block_cols: str
) -> DataFrame:
    """Verify candidate pairs and return edges with the same connectivity as the true matches.

    Pairs are hashed into blocks by `block_cols`. Each text is sent once to each block that needs it.
    """
    total_shingles = pairs.agg(zeroifnull(F.sum("shingles"))).first()[0]
    parallelism = pairs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(parallelism, math.ceil(total_shingles / _BLOCK_SHINGLES))
    block_id = pmod(xxhash64(*block_cols), lit(n_blocks))
    doc_id = explode(array("high", "low"))
    block_doc_ids = pairs.select(block_id.alias("needed_in"), doc_id.alias("doc_id"))
    return (
        pairs.select(block_id.alias("block"), "high", "low")
        .groupBy("block")
        .cogroup(block_doc_ids.distinct().join(texts_df, "doc_id").groupBy("needed_in"))
        .applyInArrow(
            lambda block_pairs, docs: _verify_block(likeness, block_pairs, docs),
            "high long, low long",
        )
    )


def _filter_cross_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key occurs in more than one `component`, adding the key's `frequency`."""
    spans_components = (F.min("component") != F.max("component")).alias("several")
    key_stats = df.groupBy(key).agg(spans_components, count("*").alias("frequency"))
    return attach(df, key_stats.filter("several").drop("several"), [key])


def _prefix_filter_shingles(
    members: DataFrame, likeness: JaccardSimilarity
) -> DataFrame:
    """Keep each member's shingles that could be the rarest shared with a cross-component match.

    `rest` bounds the overlap of such a pair: it counts this shingle and the member's more frequent
    ones.
    """

    def extract_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            shingle_sets = likeness.sets(batch["text"])
            offsets = counts_to_offsets(
                [len(shingle_set) for shingle_set in shingle_sets]
            )
            shingles = build_list_array(
                offsets, np.concatenate(shingle_sets).view(np.int64)
            )
            yield batch.select(["doc_id", "component"]).append_column(
                "shingles", shingles
            )

    sets_df = members.mapInArrow(
        extract_shingles, "doc_id long, component long, shingles array<long>"
    )
    shingles_df = sets_df.selectExpr(
        "doc_id",
        "component",
        "bigint(size(shingles)) n_shingles",
        "explode(shingles) shingle",
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        desc("frequency"), "shingle"
    )
    max_overlap = col("rest")
    return (
        _filter_cross_component_keys(shingles_df, "shingle")
        .withColumn("rest", row_number().over(frequency_window).cast("long"))
        .filter(likeness.allows(max_overlap, col("n_shingles"), max_overlap))
    )


def _find_remaining_candidates(
    unresolved: DataFrame,
    roots: DataFrame,
    texts_df: DataFrame,
    likeness: JaccardSimilarity,
) -> DataFrame:
    """Find all pairs that could merge two components, among members of multi-component regions."""
    entries = unresolved.join(roots.toDF("doc_id", "root"), "doc_id", "left").select(
        "region", "doc_id", coalesce("root", "doc_id").alias("component")
    )
    members = (
        _filter_cross_component_keys(entries, "region")
        .select("doc_id", "component")
        .distinct()
    )
    prefixes = materialize(
        _prefix_filter_shingles(members.join(texts_df, "doc_id"), likeness), "prefixes"
    )

    # Every pair has a document outside its shingle's largest component, so probe with only those.
    shingle_stats = (
        prefixes.groupBy("shingle", "component")
        .agg(count("*").alias("members"), F.min("n_shingles").alias("smallest"))
        .groupBy("shingle")
        .agg(
            F.max(struct("members", "component"))["component"].alias("main"),
            F.min("smallest").alias("smallest"),
        )
    )
    component = col("component")
    size = col("n_shingles")
    probes = attach(prefixes, shingle_stats, ["shingle"]).filter(
        (component != col("main")) & likeness.allows(col("rest"), size, col("smallest"))
    )
    partners = prefixes.selectExpr(
        "shingle",
        "doc_id AS partner",
        "n_shingles AS partner_shingles",
        "component AS partner_component",
        "rest AS partner_rest",
    )
    return probes.join(partners, "shingle").filter(
        (component != col("partner_component"))
        & likeness.allows(least("rest", "partner_rest"), size, col("partner_shingles"))
    )


def _find_component_roots(
    distinct_sets: DataFrame,
    texts_df: DataFrame,
    likeness: JaccardSimilarity,
    forest: LshForest,
):
    """Return edges from documents in `distinct_sets` to the smallest id in their component."""
    candidates, unresolved = search(distinct_sets, forest)
    pairs = _materialize_candidate_pairs(candidates, likeness)
    candidate_ids = unresolved.select("doc_id").union(
        pairs.select(explode(array("high", "low")))
    )
    texts_df = materialize(
        filter_by_ids(texts_df, candidate_ids.distinct()).distinct(), "candidate-texts"
    )

    edges = materialize(
        _verify_pairs(pairs, texts_df, likeness, "high").distinct(), "links"
    )
    roots = find_connected_components(edges)
    extra_pairs = _materialize_candidate_pairs(
        _find_remaining_candidates(unresolved, roots, texts_df, likeness), likeness
    )
    if extra_pairs.isEmpty():
        return roots
    # One document may appear in very many of these pairs, so hash on both ids to avoid skew.
    edges = roots.union(_verify_pairs(extra_pairs, texts_df, likeness, "high", "low"))
    return find_connected_components(materialize(edges.distinct(), "links"))


def near_copy_groups(
    docs: DataFrame,
    likeness: JaccardSimilarity = JaccardSimilarity(),
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Assign each row to a near-duplicate cluster and mark the smallest `doc_id` in each as kept.

    Texts are tokenized on ASCII whitespace with A-Z lowercased, and are never truncated. A text
    shorter than one shingle forms a single shingle; a null or blank text matches nothing. Returns
    `doc_id`, `n_shingles`, `component_id` (the smallest id in the connected component), `kept` and
    `text_key` for every row, so empty input gives empty output.

    Duplicate rows get the same result. Different texts with the same id each retain their matches
    and may be treated as one document. Rows with a null id match nothing and are always kept.
    """
    limit_batch_bytes(docs.sparkSession)
    texts_df = select_texts(docs)
    sketches = materialize(_compute_sketches(texts_df, likeness, forest), "sketches")
    is_matchable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    distinct_sets = (
        sketches.filter(is_matchable)
        .groupBy("set_digest", "n_shingles")
        .agg(
            F.min("doc_id").alias("doc_id"),
            first("region").alias("region"),
            first("tail").alias("tail"),
        )
    )
    components = (
        distinct_sets.select("set_digest", col("doc_id").alias("high"))
        .join(
            _find_component_roots(distinct_sets, texts_df, likeness, forest),
            "high",
            "left",
        )
        .select("set_digest", coalesce("low", "high").alias("least"))
    )
    component_id = when(is_matchable, col("least")).otherwise(col("doc_id"))
    return attach(sketches, components, ["set_digest"], "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
        "text_key",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Drop near duplicates, keeping the rows with the smallest id in each `near_copy_groups` cluster."""
    return anti_join_docs(docs, near_copy_groups(docs, **options).filter("NOT kept"))
