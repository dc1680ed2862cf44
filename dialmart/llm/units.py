"""Count text units, such as words or n-grams, and sum per-unit values over each text.

The unit table grows with the corpus and stays distributed. Only a bounded number of its most
frequent entries are broadcast for map-side lookup. These are also its hot keys, so the shuffle for
the remaining units is not skewed. In diverse text the remaining units are a sizeable share of the
total, so they are packed into bundles instead of being shuffled one per row.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dialmart.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    encode,
    concat_ranges,
    runs,
)
from dialmart.llm.bundles import (
    Batches,
    pack_by_lane,
    apply_by_lane,
    chunk_by_weight,
    unpack_numbers,
    pack,
)
from dialmart.llm.texts import BLOCK_BYTES, blocks, flatten_bytes

_MAX_BROADCAST_UNIT_LENGTH = 64
_COUNT_BATCH_SIZE = 2_000_000
_MAX_BUFFERED_COUNTS = 600_000
_CHUNK_BYTES = 8 * BLOCK_BYTES
_UNITS_PER_BUCKET = 500_000


class UnitSplitter(NamedTuple):
    """A unit's SQL type and a function that splits texts into units and per-text unit counts.

    Every text has at least one unit. `split` receives about `block_bytes` of text at a time.
    """

    sql_type: str
    split: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
    block_bytes: int = 4 * BLOCK_BYTES

    def of(self, texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Apply `split` to each block of texts."""
        return (self.split(texts[block]) for block in blocks(texts, self.block_bytes))


def count_units(texts: DataFrame, units: UnitSplitter) -> DataFrame:
    """Count each `unit` of `text` across all rows (`seen`) and `training` rows (`trained`)."""
    num_buckets = 8 * _min_buckets(texts)

    def count_batches(batches: Batches) -> Batches:
        for batch in batches:
            for is_training in batch["training"].unique().to_pylist():
                subset = batch["text"].filter(pc.equal(batch["training"], is_training))
                for chunk in chunk_by_weight(
                    (part for part, _ in units.of(subset)), _COUNT_BATCH_SIZE
                ):
                    unit, counts = _counted(pa.concat_arrays(chunk))
                    yield pa.record_batch(
                        {"unit": unit, "seen": counts, "trained": counts * is_training}
                    )

    def partition_counts(batches: Batches) -> Batches:
        for chunk in chunk_by_weight(count_batches(batches), _MAX_BUFFERED_COUNTS):
            unit, counts, train_counts = _merge_counts(chunk).columns
            yield pack_by_lane(
                _hash_units(unit) % num_buckets,
                unit=unit,
                counts=np.column_stack([counts, train_counts]),
            )

    def reduce_counts(buckets: Iterator[Batches]) -> Batches:
        for bucket in buckets:
            buffered = []
            for batch in bucket:
                counts, train_counts = (
                    unpack_numbers(batch["counts"], np.int64).reshape(-1, 2).T
                )
                unit = batch["unit"].flatten()
                buffered.append(
                    pa.record_batch(
                        {"unit": unit, "seen": counts, "trained": train_counts}
                    )
                )
                if sum(map(len, buffered[1:])) > max(
                    len(buffered[0]), _MAX_BUFFERED_COUNTS
                ):
                    buffered = [_merge_counts(buffered)]
            yield _merge_counts(buffered)

    partial_counts = texts.select("text", "training").mapInArrow(
        partition_counts, f"lane bigint, unit array<{units.sql_type}>, counts binary"
    )
    return apply_by_lane(
        partial_counts,
        reduce_counts,
        f"unit {units.sql_type}, seen bigint, trained bigint",
    )


def partial_sums(
    texts: DataFrame,
    units: UnitSplitter,
    unit_table: DataFrame,
    value_cols: Sequence[str],
    broadcast_units: int,
) -> DataFrame:
    """Return partial sums of `rows` and `value_cols`, to be aggregated by `doc_id` and `text_hash`.

    Once aggregated, `rows` counts the matching rows in `texts` and each value column is totalled
    over all their units. `unit_table` must contain every unit of the texts exactly once, with
    `seen` from `count_units`.

    Each chunk of texts sums its frequent units locally and sends lookup requests for the rest to
    the table's buckets. A second shuffle returns the responses to the chunk. Read `texts` from
    files: if a retried task sees its rows in a different order, the responses will not match the
    requests and the job fails.
    """
    frequent_units = (
        _most_frequent(unit_table, broadcast_units)
        .select("unit", "seen", *value_cols)
        .toArrow()
    )
    frequent_units = frequent_units.sort_by([("seen", "descending")])
    broadcast_table = texts.sparkSession.sparkContext.broadcast(
        (
            frequent_units["unit"].combine_chunks(),
            [frequent_units[name].to_numpy() for name in value_cols],
        )
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    shuffle_schema = (
        f"lane bigint, lot bigint, doc_id array<{id_type}>, text_hash array<bigint>, "
        f"unit array<{units.sql_type}>, owner binary, sums binary"
    )
    num_buckets = max(_min_buckets(texts), unit_table.count() // _UNITS_PER_BUCKET)
    lookup = _ShuffleLookup(
        units,
        list(value_cols),
        num_buckets,
        to_arrow_schema(StructType.fromDDL(shuffle_schema)),
    )

    keyed_texts = texts.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    requests = keyed_texts.withColumn(
        "row_hash", F.xxhash64("doc_id", "text_hash")
    ).mapInArrow(
        lambda batches: lookup.ask(batches, *broadcast_table.value), shuffle_schema
    )
    entries = unit_table.select("unit", *value_cols).mapInArrow(
        lookup.offer, shuffle_schema
    )
    responses = apply_by_lane(
        requests.union(entries), lookup.answer, shuffle_schema, F.isnotnull("lot")
    )
    value_fields = ", ".join(f"{name} double" for name in value_cols)
    output_schema = f"doc_id {id_type}, text_hash bigint, rows bigint, {value_fields}"
    return apply_by_lane(responses, lookup.total, output_schema)


class _ShuffleLookup(NamedTuple):
    """Map and reduce steps for the two shuffles in `partial_sums`. There are four bundle types:

    * table entries: `unit`, with its values in `sums`;
    * lookup requests from a chunk (`lot`): `unit`, with its text's index in `owner`;
    * a chunk's texts: `doc_id`, `text_hash` and their partial `sums`;
    * lookup responses: `sums` per `owner`.

    For texts and responses, `sums` has an extra trailing value that tracks pending lookups.
    """

    units: UnitSplitter
    values: list[str]
    lanes: int
    schema: pa.Schema

    def offer(self, batches: Batches) -> Batches:
        for chunk in chunk_by_weight(batches, _CHUNK_BYTES, _batch_nbytes):
            batch = pa.concat_batches(chunk)
            unit = batch["unit"]
            sums = np.column_stack(batch.select(self.values).columns)
            yield self._filled(
                pack_by_lane(_hash_units(unit) % self.lanes, unit=unit, sums=sums)
            )

    def ask(
        self, batches: Batches, frequent_units: pa.Array, unit_values: list[np.ndarray]
    ) -> Batches:
        find_indices = _build_index_lookup(frequent_units)
        # Append a zero so that lookup misses (index -1) add nothing to the sums.
        unit_values = [np.append(column, 0.0) for column in unit_values]
        for chunk in chunk_by_weight(filter(len, batches), _CHUNK_BYTES, _batch_nbytes):
            sums, unmatched_units = [], []
            for block_units, sizes in (
                part for batch in chunk for part in self.units.of(batch["text"])
            ):
                indices, offsets = find_indices(block_units), lengths_to_offsets(sizes)
                misses = np.flatnonzero(indices < 0)
                local_sums = [
                    np.add.reduceat(column[indices], offsets[:-1])
                    for column in unit_values
                ]
                sums.append(
                    np.column_stack(
                        [*local_sums, np.diff(np.searchsorted(misses, offsets))]
                    )
                )
                unmatched_units.append(block_units.take(misses))

            keys = pa.concat_batches([batch.drop_columns("text") for batch in chunk])
            digest = hashlib.blake2b(
                keys["row_hash"].to_numpy(), digest_size=8
            ).digest()
            chunk_id, chunk_offsets = int.from_bytes(digest, signed=True), np.array(
                [0, len(keys)]
            )
            sums = np.vstack(sums)
            unit = pa.concat_arrays(unmatched_units)
            columns = {
                "doc_id": keys["doc_id"],
                "text_hash": keys["text_hash"],
                "sums": sums,
            }
            packed = pa.record_batch(
                {column: pack(columns[column], chunk_offsets) for column in columns}
            )
            yield self._filled(packed, lane=chunk_id % self.lanes, lot=chunk_id)

            text_idx = np.repeat(
                np.arange(len(keys), dtype=np.int32), sums[:, -1].astype(np.int64)
            )
            requests = pack_by_lane(
                _hash_units(unit) % self.lanes, unit=unit, owner=text_idx
            )
            yield self._filled(requests, lot=chunk_id)

    def answer(self, buckets: Iterator[Batches]) -> Batches:
        for bucket in buckets:
            entries = []
            for batch in map(
                pa.concat_batches, chunk_by_weight(bucket, _CHUNK_BYTES, _batch_nbytes)
            ):
                entries.append(batch.filter(batch["lot"].is_null()))
                texts = batch.filter(batch["unit"].is_null())
                yield texts.set_column(0, "lane", texts["lot"]).cast(self.schema)
                if len(requests := batch.filter(batch["owner"].is_valid())):
                    yield self._answers(requests, pa.concat_batches(entries))

    def total(self, chunks: Iterator[Batches]) -> Batches:
        width = len(self.values) + 1
        for chunk in chunks:
            batch = pa.concat_batches(list(chunk))
            texts, responses = (
                batch.filter(predicate(batch["owner"]))
                for predicate in (pc.is_null, pc.is_valid)
            )
            keys = {name: texts[name][:1].flatten() for name in ("doc_id", "text_hash")}
            num_texts, text_idx = len(keys["doc_id"]), unpack_numbers(
                responses["owner"], np.int32
            )
            # Identical chunks share a chunk id and are aggregated like duplicate rows.
            text_idx = np.concatenate(
                [np.tile(np.arange(num_texts), len(texts)), text_idx]
            )
            sums = np.concatenate(
                [
                    unpack_numbers(part["sums"], np.float64)
                    for part in (texts, responses)
                ]
            )
            *totals, pending = (
                np.bincount(text_idx, column) for column in sums.reshape(-1, width).T
            )
            if pending.any():
                raise RuntimeError(
                    "the texts changed their order in a retry; store them first"
                )
            row_counts = {"rows": np.full(num_texts, len(texts))}
            yield pa.record_batch(keys | row_counts | dict(zip(self.values, totals)))

    def _answers(
        self, requests: pa.RecordBatch, entries: pa.RecordBatch
    ) -> pa.RecordBatch:
        indices = pc.index_in(
            requests["unit"].flatten(), entries["unit"].flatten()
        ).to_numpy()
        unit_values = unpack_numbers(entries["sums"], np.float64).reshape(
            -1, len(self.values)
        )
        text_idx = unpack_numbers(requests["owner"], np.int32)
        request_idx = pc.list_parent_indices(requests["unit"]).to_numpy()
        starts, sizes = runs(request_idx << 32 | text_idx)
        sums = np.column_stack(
            [
                *(np.add.reduceat(column[indices], starts) for column in unit_values.T),
                -sizes,
            ]
        )
        offsets = np.searchsorted(request_idx[starts], np.arange(len(requests) + 1))
        packed = {"owner": pack(text_idx[starts], offsets), "sums": pack(sums, offsets)}
        return self._filled(pa.record_batch({"lane": requests["lot"]} | packed))

    def _filled(self, batch: pa.RecordBatch, **constants: int) -> pa.RecordBatch:
        columns = {
            field.name: pa.nulls(len(batch), field.type) for field in self.schema
        }
        columns |= {
            name: np.full(len(batch), value) for name, value in constants.items()
        }
        columns |= dict(zip(batch.column_names, batch.columns))
        return pa.record_batch(columns).cast(self.schema)


def _batch_nbytes(batch: pa.RecordBatch) -> int:
    return batch.nbytes


def _min_buckets(df: DataFrame) -> int:
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 48)


def _counted(units: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct units and their counts. For integers, sorting is faster than hashing."""
    if pa.types.is_integer(units.type):
        sorted_units = np.sort(units.to_numpy())
        starts, counts = runs(sorted_units)
        return pa.array(sorted_units[starts]), counts
    codes, distinct = encode(units)
    return distinct, np.bincount(codes)


def _merge_counts(counts: list[pa.RecordBatch]) -> pa.RecordBatch:
    combined = pa.concat_batches(counts)
    codes, distinct = encode(combined["unit"])
    totals = {
        name: np.bincount(codes, combined[name].to_numpy())
        for name in ("seen", "trained")
    }
    return pa.record_batch({"unit": distinct} | totals).cast(combined.schema)


def _hash_units(units: pa.Array, bits: int = 32) -> np.ndarray:
    """Hash integer or string units deterministically across processes."""
    if pa.types.is_integer(units.type):
        keys = units.to_numpy().view(np.uint64)
    else:
        data, offsets = flatten_bytes(units)
        positions = concat_ranges(np.ones(len(units), np.int64), np.diff(offsets))
        mixed = (positions << 8 | data).view(np.uint64) * GOLDEN_RATIO_64
        keys = np.diff(np.append(np.uint64(0), np.cumsum(mixed ^ mixed >> 29))[offsets])
    return (keys * GOLDEN_RATIO_64 >> (64 - bits)).view(np.int64)


def _build_index_lookup(vocab: pa.Array) -> Callable[[pa.Array], np.ndarray]:
    """Build a function that maps units to their indices in `vocab`, or to -1 on a miss.

    `vocab` is sorted by descending frequency. Integers use a direct-mapped hash table, so on a
    collision only the first unit is found.
    """
    if not (len(vocab) and pa.types.is_integer(vocab.type)):
        return (
            lambda units: pc.index_in(units, vocab)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
    bits = len(vocab).bit_length() + 3
    keys = vocab.to_numpy()
    hash_to_slot = partial(_hash_units, bits=bits)
    slots = np.zeros(1 << bits, np.int32)
    occupied, first_idx = np.unique(hash_to_slot(vocab), return_index=True)
    slots[occupied] = first_idx

    def find_indices(units: pa.Array) -> np.ndarray:
        indices = slots[hash_to_slot(units)].astype(np.int64)
        indices[keys[indices] != units.to_numpy()] = -1
        return indices

    return find_indices


def _most_frequent(unit_table: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` of the most frequent short units, taking only whole frequency bins."""
    short_units = unit_table.where(
        F.octet_length(F.col("unit").cast("string")) <= _MAX_BROADCAST_UNIT_LENGTH
    )
    frequency_bin = F.floor(2 * F.log2("seen"))
    selected_bins = []
    for bin_id, size in sorted(
        short_units.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        limit -= size
        if limit >= 0:
            selected_bins.append(bin_id)
    return short_units.where(frequency_bin.isin(selected_bins))
