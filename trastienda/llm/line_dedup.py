"""Cross-document line deduplication, backed by an index that supports document deletion.

The index stores the exact document count of each line. Lines at or above the threshold are also
kept in sharded cuckoo filters, which rule out nearly all other lines without a join to the counts.
Deleting documents decrements the counts and removes lines from the filters as needed, after which
the index behaves as if those documents had never been inserted.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass, replace
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.llm import corpus
from trastienda.llm.arrays import text_bytes
from trastienda.llm.cuckoo import CuckooFilter
from trastienda.llm.expressions import let
from trastienda.operators.lookups import lookup
from trastienda.sources import files

_DIGEST_BYTES = 16
_DOCUMENTS_PER_SHARD = 10_000
_MIN_SHARDS = 64
_PROBES_PER_TASK = 500_000
_TABLE_SCHEMAS = {
    "references": "doc_id long, digest binary",
    "counts": "digest binary, n_docs long",
    "filters": "shard long, slots binary",
}


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Index the documents and remove their common lines; see `LineIndex.clean`."""
    shards = max(docs.count() // _DOCUMENTS_PER_SHARD, _MIN_SHARDS)
    index = LineIndex.empty(docs.sparkSession, shards, min_documents, min_length)
    with corpus.working_tables(docs.sparkSession) as persist_result:
        return _drop_lines(docs, persist_result(index.insert(docs).find(docs)))


@dataclass(frozen=True)
class LineIndex:
    """An immutable index of document lines. Updates return a new index and leave this one valid.

    A line's key is the line with ASCII whitespace trimmed and A-Z lowercased; the tables store its
    128-bit digest. Updates write only the affected rows, to temporary storage. Use `save` to write
    the full index to durable storage.

    Attributes:
        references: The distinct (`doc_id`, `digest`) pairs.
        counts: The document count, `n_docs`, of each `digest`.
        filters: The serialized cuckoo filter, `slots`, of each `shard` that ever had a common line.
        shards: The number of shards, fixed at creation. One per 10,000 documents is ample.
        min_documents: The minimum document count for a line to be considered common.
        min_length: The minimum key length in code points. Shorter keys are never common.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    min_documents: int
    min_length: int

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        shards: int,
        min_documents: int = 10,
        min_length: int = 1,
    ) -> "LineIndex":
        if shards < 1 or min_documents < 1:
            raise ValueError("shards and min_documents must be at least 1")
        tables = [
            spark.createDataFrame([], schema).limit(0)
            for schema in _TABLE_SCHEMAS.values()
        ]
        return cls(*tables, shards, min_documents, min_length)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        settings = json.loads(
            files.read_text(spark, files.join(path, "settings", "index.json"))
        )
        tables = {
            name: spark.read.schema(schema).parquet(files.join(path, name))
            for name, schema in _TABLE_SCHEMAS.items()
        }
        return cls(**tables, **settings)

    def save(self, path: str) -> "LineIndex":
        """Write the index to a new directory. It can't be loaded until the write completes."""
        spark = self.counts.sparkSession
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(files.join(path, name))
        settings = json.dumps(
            {name: getattr(self, name) for name in vars(self).keys() - _TABLE_SCHEMAS}
        )
        files.write_text_atomically(
            spark, files.join(path, "settings"), "index.json", settings
        )
        return self.load(spark, path)

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Add the documents' lines to the index.

        Each id is counted once per line across all rows and insertions, so inserting is
        idempotent. Rows with a null id are ignored.
        """
        lines = self._lines(docs.filter(F.col("doc_id").isNotNull()))
        refs = lines.select("row.doc_id", "digest").distinct()
        new_refs = corpus.store(
            refs.join(self.references, ["doc_id", "digest"], "left_anti")
        )
        return replace(
            self._recounted(new_refs, 1),
            references=self.references.unionByName(new_refs),
        )

    def delete(self, ids: DataFrame) -> "LineIndex":
        """Remove documents from the index by `doc_id`. Unknown and null ids are ignored."""
        deleted_ids = corpus.store(ids.select("doc_id").distinct())
        deleted_refs = self.references.join(deleted_ids, "doc_id", "left_semi")
        remaining_refs = self.references.join(deleted_ids, "doc_id", "left_anti")
        return replace(self._recounted(deleted_refs, -1), references=remaining_refs)

    def find(
        self, docs: DataFrame, probes_per_task: int = _PROBES_PER_TASK
    ) -> DataFrame:
        """Return each `row` that has common lines, with their zero-based numbers as `lines`."""
        confirmed = lookup(
            self._suspects(docs, probes_per_task), self._common(), "digest", "inner"
        )
        return confirmed.groupBy("row").agg(F.collect_set("line").alias("lines"))

    def clean(
        self, docs: DataFrame, probes_per_task: int = _PROBES_PER_TASK
    ) -> DataFrame:
        """Remove common lines from `text`, adding `n_lines` (the original count) and `n_dropped`.

        Lines are split on line feeds and may be of any length. Null or empty text counts as one
        empty line and is left unchanged; text with all its lines removed becomes empty. The
        documents don't have to be in the index, and their ids may be null or duplicated.
        Other columns are preserved unless an output column has the same name. Empty input produces
        empty output.
        """
        with corpus.working_tables(docs.sparkSession) as persist_result:
            return _drop_lines(docs, persist_result(self.find(docs, probes_per_task)))

    def _shard(self) -> Column:
        return F.pmod(F.xxhash64("digest"), self.shards).alias("shard")

    def _common(self) -> DataFrame:
        return self.counts.filter(F.col("n_docs") >= self.min_documents).select(
            "digest"
        )

    def _lines(self, docs: DataFrame) -> DataFrame:
        """Return the `row`, `line` number and `digest` of each line whose key is long enough."""
        min_length = self.min_length
        return corpus.select_keyed_texts(docs).mapInArrow(
            lambda batches: _digest_lines(batches, min_length),
            f"{corpus.ROW_FIELD}, line int, digest binary",
        )

    def _suspects(self, docs: DataFrame, probes_per_task: int) -> DataFrame:
        """Return the lines that pass their shard's filter, salting skewed shards across tasks."""
        lines = corpus.store(self._lines(docs).withColumn("shard", self._shard()))
        rows_per_partition = (
            lines.count() // corpus.get_shuffle_partitions(docs.sparkSession) + 1
        )
        skewed_shards = corpus.find_skewed_groups(
            lines, ["shard"], F.lit(1), min(probes_per_task, rows_per_partition)
        )
        probes = corpus.with_salt(lines, skewed_shards, "row", "line").drop("salts")
        filters = corpus.explode_salts(self.filters, skewed_shards).select(
            "shard", "salt", "slots"
        )
        cogrouped = probes.groupBy("shard", "salt").cogroup(
            filters.groupBy("shard", "salt")
        )
        return cogrouped.applyInArrow(_probe_filter, probes.schema)

    def _recounted(self, refs: DataFrame, sign: int) -> "LineIndex":
        """Return an index with counts and filters updated for added (+1) or removed (-1) `refs`."""
        deltas = refs.groupBy("digest").agg((F.count("*") * sign).alias("change"))
        old_count = F.coalesce("n_docs", F.lit(0))
        new_count = old_count + F.col("change")
        updated = corpus.store(
            deltas.join(self.counts, "digest", "left").select(
                "digest",
                new_count.alias("n_docs"),
                (old_count >= self.min_documents).alias("was_in"),
                (new_count >= self.min_documents).alias("is_in"),
            )
        )
        unchanged = self.counts.join(updated, "digest", "left_anti")
        counts = unchanged.unionByName(
            updated.filter("n_docs > 0").select("digest", "n_docs")
        )
        filter_changes = updated.filter("was_in != is_in").select(
            self._shard(), "digest", "was_in", "is_in"
        )
        return replace(self, counts=counts, filters=self._refiltered(filter_changes))

    def _refiltered(self, filter_changes: DataFrame) -> DataFrame:
        # Include the lines that remain common, in case a filter fills up and has to be rebuilt.
        retained = self._common().join(filter_changes, "digest", "left_anti")
        retained = retained.select(self._shard(), "digest").join(
            filter_changes, "shard", "left_semi"
        )
        flags = {"was_in": F.lit(True), "is_in": F.lit(True)}
        keys = filter_changes.unionByName(retained.withColumns(flags))
        cogrouped = keys.groupBy("shard").cogroup(self.filters.groupBy("shard"))
        updated = corpus.store(
            cogrouped.applyInArrow(_update_filter, _TABLE_SCHEMAS["filters"])
        )
        return self.filters.join(updated, "shard", "left_anti").unionByName(updated)


def _drop_lines(docs: DataFrame, common_lines: DataFrame) -> DataFrame:
    dropped_col = corpus.temp_column_name()
    all_lines = F.split(corpus.text_or_empty(), "\n")

    def rebuild_text(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), F.col(dropped_col)
        )
        return F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n")

    columns = {
        "text": F.when(F.isnull(dropped_col), F.col("text")).otherwise(
            let(all_lines, rebuild_text)
        ),
        "n_lines": F.size(all_lines).cast("long"),
        "n_dropped": F.coalesce(F.array_size(dropped_col), F.lit(0)).cast("long"),
    }
    joined = corpus.join_results(
        docs, common_lines.withColumnRenamed("lines", dropped_col)
    )
    return joined.withColumns(columns).drop(dropped_col)


def _digest_lines(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, line_numbers, digests = [], [], []
        for row_index, text in enumerate(
            batch["text"].cast(pa.large_binary()).to_pylist()
        ):
            for line_number, line in enumerate(text.lower().split(b"\n")):
                key = line.strip()
                if (
                    len(key) >= 4 * min_length
                    or len(key.decode(errors="replace")) >= min_length
                ):
                    row_indices.append(row_index)
                    line_numbers.append(line_number)
                    digests.append(blake2b(key, digest_size=_DIGEST_BYTES).digest())
        yield pa.record_batch(
            {
                "row": batch["row"].take(pa.array(row_indices, pa.int64())),
                "line": pa.array(line_numbers, pa.int32()),
                "digest": pa.array(digests, pa.binary()),
            }
        )


def _extract_filter_keys(table: pa.Table) -> np.ndarray:
    return text_bytes(table["digest"]).values.view("<u8")[:: _DIGEST_BYTES // 8]


def _probe_filter(lines: pa.Table, stored: pa.Table) -> pa.Table:
    if not len(lines) or not len(stored):
        return lines.slice(0, 0)
    return lines.filter(
        CuckooFilter(stored["slots"][0].as_py()).contains(_extract_filter_keys(lines))
    )


def _update_filter(lines: pa.Table, stored: pa.Table) -> pa.Table:
    """Return one shard's updated filter, or an empty table if the shard has no changes."""
    if not len(lines):
        return stored.slice(0, 0)
    keys = _extract_filter_keys(lines)
    was_common = lines["was_in"].to_numpy()
    is_common = lines["is_in"].to_numpy()
    all_inserted = False
    if len(stored):
        cuckoo = CuckooFilter(stored["slots"][0].as_py())
        for key in keys[~is_common].tolist():
            cuckoo.delete(key)
        all_inserted = all(map(cuckoo.insert, keys[~was_common].tolist()))
    if not all_inserted:
        cuckoo = CuckooFilter.holding(keys[is_common])
    return pa.table({"shard": lines["shard"].slice(0, 1), "slots": [cuckoo.to_bytes()]})
