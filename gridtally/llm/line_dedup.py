"""Remove lines shared by many documents, using an incremental index that supports deletes.

Exact reference counts track how many documents contain each line. Sharded cuckoo filters hold the
lines whose count has reached the threshold. Cleaning probes the filters during the scan, so only
candidate lines are joined with the counts. Unlike a Bloom filter, a cuckoo filter can remove a line
when deletions bring its count back below the threshold.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    conv,
    explode,
    lit,
    size,
    split,
    substring,
    zeroifnull,
)

from gridtally.llm.batches import counts_to_offsets, split_text_batches
from gridtally.llm.cuckoo import CuckooFilter
from gridtally.llm.frames import (
    join_decisions,
    limit_batch_bytes,
    filter_by_ids,
    text_key,
    select_texts,
)
from gridtally.operators.joins import attach
from gridtally.storage import list_committed_folders, materialize, write_folder

_DOCUMENT_KEYS = ["doc_id", "text_key"]
_ENTRY_KEYS = [*_DOCUMENT_KEYS, "inserted_in"]
_TABLE_SCHEMAS = {
    "entries": "doc_id long, text_key long, inserted_in string, keys array<binary>",
    "deletions": "doc_id long, text_key long, inserted_in string",
    "counts": "key binary, n_documents long",
    "filters": "shard int, n_bytes long, tables array<binary>",
    "commits": "min_documents int, min_chars int, shards int",
}
_FULL_SNAPSHOT_SUFFIX = "-whole"
_PROBE_BYTES = 1 << 22


def _hash_lines(text: bytes, min_chars: int) -> dict[int, bytes]:
    """Map line numbers to 128-bit digests of stripped, lowercased lines of at least `min_chars`."""
    return {
        line_no: hashlib.blake2b(line, digest_size=16).digest()
        for line_no, line in enumerate(map(bytes.strip, text.lower().split(b"\n")))
        if len(line) >= 4 * min_chars or len(line.decode(errors="replace")) >= min_chars
    }


def _update_shard_filter(
    shard: tuple, crossings: pa.Table, stored: pa.Table
) -> pa.Table:
    tables = stored["tables"][0].as_py() if len(stored) else []
    cuckoo = CuckooFilter(tables)
    is_frequent = crossings["is_frequent"].to_numpy()
    cuckoo.delete(crossings["key"].filter(~is_frequent).to_pylist())
    cuckoo.insert(crossings["key"].filter(is_frequent).to_pylist())
    tables = cuckoo.tables()
    return pa.table(
        {
            "shard": pa.array([shard[0].as_py()], pa.int32()),
            "n_bytes": [sum(map(len, tables))],
            "tables": pa.array([tables], pa.list_(pa.binary())),
        }
    )


def _encode_texts(docs: DataFrame) -> DataFrame:
    limit_batch_bytes(docs.sparkSession)
    return select_texts(docs).select(
        "doc_id", text_key().alias("text_key"), col("text").cast("binary")
    )


class LineIndex:
    """An incremental index of the lines in a corpus, persisted in a folder on shared storage.

    Texts are split on line feeds. Lines are normalized by stripping ASCII whitespace and
    lowercasing A-Z. A normalized line of at least `min_chars` characters is frequent if it appears
    in at least `min_documents` documents. A document is identified by its nullable id and its
    text, so duplicate or reinserted rows count once.

    Each update writes a new generation containing only its own documents and count deltas, and
    becomes visible once committed. A failed update leaves the index unchanged. Concurrent writers
    are not supported. Choose `shards` so that each holds at most a few million frequent lines.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int = 10,
        min_chars: int = 1,
        shards: int = 256,
    ):
        if min_documents < 1:
            raise ValueError("min_documents must be at least 1")
        self.spark, self.folder = spark, folder
        self.min_documents = min_documents
        self.min_chars = min_chars
        self.shards = shards
        generations = self._generations()
        stored_settings = (
            generations and self._read("commits", generations[-1:]).first()
        )
        if stored_settings and tuple(stored_settings) != (
            min_documents,
            min_chars,
            shards,
        ):
            raise ValueError(
                f"The index in {folder} was built with {stored_settings.asDict()}"
            )

    def insert(self, docs: DataFrame) -> None:
        """Add documents to the index and count their lines, skipping those already indexed."""
        min_chars = self.min_chars
        generation = self._next_generation()

        def extract_line_keys(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches):
                line_hashes = (
                    _hash_lines(text, min_chars) for text in batch["text"].to_pylist()
                )
                keys = pa.array(
                    [sorted({*hashes.values()}) for hashes in line_hashes],
                    pa.list_(pa.binary()),
                )
                yield batch.select(_DOCUMENT_KEYS).append_column("keys", keys)

        incoming_df = (
            _encode_texts(docs)
            .mapInArrow(
                extract_line_keys, "doc_id long, text_key long, keys array<binary>"
            )
            .dropDuplicates(_DOCUMENT_KEYS)
            .withColumn("inserted_in", lit(generation))
        )
        new_df = attach(
            incoming_df,
            self._entries().select(_DOCUMENT_KEYS),
            _DOCUMENT_KEYS,
            "left_anti",
        )
        self._count(self._write("entries", generation, new_df), 1, generation)

    def delete(self, ids: DataFrame) -> None:
        """Delete documents from the index by `doc_id`. Unknown and duplicate ids are ignored."""
        generation = self._next_generation()
        deleted_df = materialize(
            filter_by_ids(self._entries(), ids), "deleted-documents"
        )
        self._write("deletions", generation, deleted_df.select(_ENTRY_KEYS))
        self._count(deleted_df, -1, generation)

    def compact(self) -> None:
        """Rewrite the index as one full snapshot that supersedes all earlier generations."""
        generation = self._next_generation() + _FULL_SNAPSHOT_SUFFIX
        self._write("entries", generation, self._entries())
        self._write("counts", generation, self.reference_counts())
        self._write("filters", generation, self.filters())
        self._commit(generation)

    def reference_counts(self, keys: DataFrame | None = None) -> DataFrame:
        """Return `key` and `n_documents` for all indexed lines, or only for those in `keys`."""
        deltas = self._read("counts", self._generations())
        if keys is not None:
            deltas = deltas.join(keys, "key", "left_semi")
        totals = deltas.groupBy("key").agg(F.sum("n_documents").alias("n_documents"))
        return totals.filter("n_documents > 0")

    def filters(self) -> DataFrame:
        """Return each `shard` with its serialized cuckoo filter `tables` and their `n_bytes`."""
        return self._read("filters", self._generations()[-1:])

    def clean(self, docs: DataFrame, max_filter_bytes: int = 1 << 27) -> DataFrame:
        """Remove frequent lines, returning `doc_id`, `n_lines`, `n_dropped` and `text` per row.

        Filters are broadcast up to `max_filter_bytes`; the default fits about 40 million frequent
        lines. All lines in the remaining shards are checked against the exact counts, so the limit
        does not affect the result.

        The documents need not be indexed, and both the input and the index may be empty. A null or
        empty text counts as one empty line and is returned as an empty string. Texts are never
        truncated. Duplicate rows and rows with a null id each produce an output row.
        """
        candidates = materialize(
            self._suspects(docs, max_filter_bytes), "suspect-lines"
        )
        keys = materialize(candidates.select("key").distinct(), "suspect-keys")
        frequent_keys = self.reference_counts(keys).filter(
            col("n_documents") >= self.min_documents
        )
        dropped_lines = (
            attach(candidates, frequent_keys, ["key"], "left_semi")
            .groupBy(*_DOCUMENT_KEYS)
            .agg(collect_set("line_no").alias("dropped"))
        )
        join_keys = {"doc_id": col("doc_id"), "text_key": text_key()}
        kept_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), dropped), at -> lines[at])"
        return (
            join_decisions(
                select_texts(docs),
                dropped_lines,
                join_keys,
                "left",
                weight=size("dropped"),
            )
            .withColumn("lines", split("text", "\n"))
            .selectExpr(
                "doc_id",
                "bigint(size(lines)) AS n_lines",
                "bigint(zeroifnull(array_size(dropped))) AS n_dropped",
                f"IF(dropped IS NULL, text, array_join({kept_lines_sql}, '\n')) AS text",
            )
        )

    def _suspects(self, docs: DataFrame, max_filter_bytes: int) -> DataFrame:
        min_chars, shards = self.min_chars, self.shards
        broadcast_tables, unfiltered_shards = self._broadcast_filters(max_filter_bytes)

        def probe_filters(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filters = {
                shard: CuckooFilter(tables, False)
                for shard, tables in broadcast_tables.value.items()
            }
            for batch in split_text_batches(batches, _PROBE_BYTES):
                line_hashes = [
                    _hash_lines(text, min_chars) for text in batch["text"].to_pylist()
                ]
                keys = [key for hashes in line_hashes for key in hashes.values()]
                shard_ids = np.frombuffer(b"".join(keys), ">u4")[::4] % shards
                is_candidate = np.isin(shard_ids, unfiltered_shards)
                for shard in filters.keys() & set(shard_ids.tolist()):
                    key_indices = np.flatnonzero(shard_ids == shard)
                    is_candidate[key_indices] = filters[shard].contains(
                        [keys[i] for i in key_indices.tolist()]
                    )
                hits = np.flatnonzero(is_candidate)
                doc_indices = (
                    np.searchsorted(
                        counts_to_offsets([*map(len, line_hashes)]), hits, side="right"
                    )
                    - 1
                )
                line_numbers = pa.array(
                    [line_no for hashes in line_hashes for line_no in hashes],
                    pa.int32(),
                )
                yield (
                    batch.select(_DOCUMENT_KEYS)
                    .take(doc_indices)
                    .append_column("line_no", line_numbers.take(hits))
                    .append_column(
                        "key", pa.array([keys[i] for i in hits], pa.binary())
                    )
                )

        schema = "doc_id long, text_key long, line_no int, key binary"
        return _encode_texts(docs).mapInArrow(probe_filters, schema)

    def _broadcast_filters(self, max_bytes: int) -> tuple[Broadcast, list[int]]:
        """Broadcast the filters that fit in `max_bytes`; also return the excluded shard ids."""
        filters = self.filters()
        sizes = sorted(filters.select("shard", "n_bytes").collect())
        cumulative_bytes = accumulate(n_bytes for _, n_bytes in sizes)
        excluded_shards = [
            shard
            for (shard, _), total in zip(sizes, cumulative_bytes)
            if total > max_bytes
        ]
        included = filters.filter(
            col("shard") < min(excluded_shards, default=self.shards)
        ).toArrow()
        tables = dict(
            zip(included["shard"].to_pylist(), included["tables"].to_pylist())
        )
        return self.spark.sparkContext.broadcast(tables), excluded_shards

    def _count(self, entries: DataFrame, sign: int, generation: str) -> None:
        """Write count deltas, update the filters for keys that cross the threshold, and commit."""
        deltas = entries.select(explode("keys").alias("key")).groupBy("key").count()
        deltas = deltas.select("key", (sign * col("count")).alias("n_documents"))
        deltas = self._write("counts", generation, deltas).toDF("key", "change")

        previous_count = zeroifnull("n_documents")
        is_frequent = previous_count + col("change") >= self.min_documents
        key_prefix = conv(F.hex(substring("key", 1, 4)), 16, 10).cast("long")
        shard = (key_prefix % self.shards).cast("int")
        filters = (
            deltas.join(self.reference_counts(deltas), "key", "left")
            .filter(is_frequent != (previous_count >= self.min_documents))
            .select(shard.alias("shard"), "key", is_frequent.alias("is_frequent"))
            .groupBy("shard")
            .cogroup(self.filters().groupBy("shard"))
            .applyInArrow(_update_shard_filter, _TABLE_SCHEMAS["filters"])
        )
        self._write("filters", generation, filters.filter("n_bytes > 0"))
        self._commit(generation)

    def _entries(self) -> DataFrame:
        generations = self._generations()
        entries, deletions = (
            self._read(name, generations) for name in ("entries", "deletions")
        )
        return attach(entries, deletions, _ENTRY_KEYS, "left_anti")

    def _generations(self) -> list[str]:
        names = sorted(list_committed_folders(self.spark, f"{self.folder}/commits"))
        snapshot_indices = [
            i for i, name in enumerate(names) if name.endswith(_FULL_SNAPSHOT_SUFFIX)
        ]
        return names[max(snapshot_indices, default=0) :]

    def _next_generation(self) -> str:
        latest = max(self._generations(), default="0")
        return f"{int(latest.split('-')[0]) + 1:08d}-{uuid.uuid4().hex[:12]}"

    def _read(self, table: str, generations: list[str]) -> DataFrame:
        written = {*generations} & {
            *list_committed_folders(self.spark, f"{self.folder}/{table}")
        }
        if not written:
            return self.spark.createDataFrame([], _TABLE_SCHEMAS[table]).limit(0)
        folders = [
            f"{self.folder}/{table}/{generation}" for generation in sorted(written)
        ]
        return self.spark.read.schema(_TABLE_SCHEMAS[table]).parquet(*folders)

    def _write(self, table: str, generation: str, df: DataFrame) -> DataFrame:
        write_folder(df, f"{self.folder}/{table}/{generation}")
        return self._read(table, [generation])

    def _commit(self, generation: str) -> None:
        names = ("min_documents", "min_chars", "shards")
        settings = [lit(getattr(self, name)).alias(name) for name in names]
        self._write(
            "commits", generation, self.spark.range(0, 1, 1, 1).select(*settings)
        )
