"""Scene totals and daily means for bundles of neighbouring zones.

Most zones contain a single weather point, so aggregating by zone and scene barely reduces the row count.
Instead, each row holds one scene for a whole bundle, with one array element per zone. These rows are
shuffled once, by bundle, so all dates for a zone are processed in the same task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from acrewatch.operators.zonal import BUNDLE, ZONE
from acrewatch.sources.workspace import ship_library

BUNDLE_SCENE_KEY = (BUNDLE, "sensor_id", "scene_id", "date")

# Aggregate this many matched pixels at a time to bound task memory regardless of input file size.
ROWS_PER_AGGREGATION = 200_000

# A bundle's totals can be shuffled as one compressed value. Below MIN_PACKED_ROWS, this is not worth the overhead.
PACKED = "packed"
MIN_PACKED_ROWS = 64


class Sensor(NamedTuple):
    """A feed's ``sensor_id`` and the output column names for its daily scene count and measures."""

    sensor_id: int
    scenes: str
    measures: Sequence[str]


def build_totals_schema(num_values: int) -> str:
    """Return the DDL schema of the array columns that :func:`bundle_totals` produces for ``num_values`` values."""
    value_fields = (
        f"value{i}_sum array<double>, value{i}_count array<int>"
        for i in range(num_values)
    )
    return ", ".join([f"{ZONE} array<bigint>", *value_fields])


def bundle_totals(
    matched_df: DataFrame,
    values: Sequence[Column],
    extra_keys: Sequence[str] = (),
    pack: bool = False,
) -> DataFrame:
    """Pre-aggregate pixels by bundle and scene into arrays of zones, sums and counts, without a shuffle.

    Nulls are ignored separately for each value. A scene whose pixels are far apart in the input produces several
    rows, which :func:`compute_daily_means` merges, as it does rows from separate deliveries. ``pack`` compresses
    the totals for a faster shuffle, but only :func:`map_bundles` can read the packed format.

    A pixel's ``zone_id`` may be an array of zones, which reduces the per-row cost of sending data to Python.
    """
    keys = [*BUNDLE_SCENE_KEY, *extra_keys]
    value_names = [f"value{i}" for i in range(len(values))]
    array_fields = StructType.fromDDL(build_totals_schema(len(values)))
    schema = StructType([*matched_df.select(*keys).schema, *array_fields]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pixels in _coalesce_batches(
            map(_explode_zones, batches), ROWS_PER_AGGREGATION
        ):
            totals = pa.table(
                _scene_columns(pixels, keys, value_names), schema.names
            ).cast(arrow_schema)
            yield from (_pack_totals(totals) if pack else totals).to_batches()

    ship_library(matched_df.sparkSession)
    aliased_values = (value.alias(name) for name, value in zip(value_names, values))
    output_schema = (
        StructType([*schema, StructField(PACKED, BinaryType())]) if pack else schema
    )
    return matched_df.select(*keys, ZONE, *aliased_values).mapInArrow(
        aggregate_batches, output_schema
    )


def map_bundles(
    totals_df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group the output of :func:`bundle_totals` by bundle and apply ``func`` to each unpacked group."""
    ship_library(totals_df.sparkSession)
    return totals_df.groupBy(BUNDLE).applyInArrow(
        lambda table: func(_unpack_totals(table)), schema
    )


def compute_daily_means(totals: pa.Table, sensors: Sequence[Sensor]) -> pa.Table:
    """Compute each sensor's scene count and mean of scene means per zone and date from one bundle's totals.

    Returns a row wherever any sensor has a scene. Each zone's rows are contiguous and sorted by date.
    """
    zones = pc.unique(pc.list_flatten(totals[ZONE]))
    dates = pc.unique(totals["date"]).sort()
    size = len(zones) * len(dates)
    counts = {}
    means = {}
    for sensor in sensors:
        rows = totals.filter(pc.equal(totals["sensor_id"], sensor.sensor_id))
        zones_per_row = pc.list_value_length(rows[ZONE]).to_numpy()
        zone_idx = _lookup_indices(pc.list_flatten(rows[ZONE]), zones)
        date_idx = _lookup_indices(rows["date"], dates)
        scene_codes = _factorize(rows["scene_id"])[0] * len(dates) + date_idx
        pair_codes, num_pairs = _factorize(
            np.repeat(scene_codes, zones_per_row) * len(zones) + zone_idx
        )
        zone_date_idx = np.empty(num_pairs, np.int64)
        zone_date_idx[pair_codes] = zone_idx * len(dates) + np.repeat(
            date_idx, zones_per_row
        )
        counts[sensor.scenes] = np.bincount(zone_date_idx, minlength=size)
        for i, name in enumerate(sensor.measures):
            partials = (
                pc.list_flatten(rows[f"value{i}_{stat}"]).to_numpy()
                for stat in ("sum", "count")
            )
            sums, pixel_counts = (
                np.bincount(pair_codes, partial) for partial in partials
            )
            with np.errstate(all="ignore"):
                scene_means = np.where(pixel_counts > 0, sums / pixel_counts, 0.0)
                means[name] = np.bincount(
                    zone_date_idx, scene_means, size
                ) / np.bincount(zone_date_idx, pixel_counts > 0, size)

    observed = np.flatnonzero(sum(counts.values()))
    zone_idx, date_idx = np.divmod(observed, max(len(dates), 1))
    columns = {ZONE: zones.take(zone_idx), "date": dates.take(date_idx)} | {
        name: count[observed] for name, count in counts.items()
    }
    return pa.table(
        columns
        | {name: _finite_or_null(mean[observed]) for name, mean in means.items()}
    )


def _scene_columns(
    pixels: pa.Table, keys: Sequence[str], value_names: Sequence[str]
) -> list[pa.Array]:
    """Build the :func:`bundle_totals` columns for ``pixels``, keeping each bundle contiguous for better compression."""
    scene_codes, num_scenes = _factorize(pixels[keys[0]])
    for key in keys[1:]:
        key_codes, cardinality = _factorize(pixels[key])
        if num_scenes * cardinality >= 2**63:
            scene_codes, num_scenes = _factorize(scene_codes)
        scene_codes = scene_codes * cardinality + key_codes
        num_scenes = num_scenes * cardinality
    zone_codes, num_zones = _factorize(pixels[ZONE])
    pair_codes, num_pairs = _factorize(
        _factorize(scene_codes)[0] * num_zones + zone_codes
    )

    representative_idx = np.empty(num_pairs, np.int64)
    representative_idx[pair_codes] = np.arange(len(pixels))
    order = np.argsort(scene_codes[representative_idx], kind="stable")
    representative_idx = representative_idx[order]
    offsets = np.flatnonzero(
        np.diff(scene_codes[representative_idx], prepend=-1, append=-1)
    ).astype(np.int32)
    arrays = [pixels[ZONE].take(representative_idx).combine_chunks()]
    for name in value_names:
        for weights in (pixels[name].fill_null(0.0), pixels[name].is_valid()):
            arrays.append(np.bincount(pair_codes, weights.to_numpy())[order])
    group_keys = pixels.select(keys).take(representative_idx[offsets[:-1]])
    return [
        *group_keys.columns,
        *(pa.ListArray.from_arrays(offsets, array) for array in arrays),
    ]


def _pack_totals(totals: pa.Table) -> pa.Table:
    """Serialize each long run of a bundle's rows into one row, as a compressed Arrow IPC stream in ``PACKED``.

    Zones, counts and scene names repeat across rows, so they compress far better in a columnar format.
    """
    bundle_ids = totals[BUNDLE].to_numpy()
    starts = np.flatnonzero(np.r_[True, bundle_ids[1:] != bundle_ids[:-1]])
    lengths = np.diff(starts, append=len(totals))
    should_pack = lengths >= MIN_PACKED_ROWS
    payloads = []
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for start, length in zip(starts[should_pack], lengths[should_pack]):
        with pa.ipc.new_stream(
            sink := pa.BufferOutputStream(), totals.schema, options=options
        ) as writer:
            writer.write_table(totals.slice(start, length))
        payloads.append(sink.getvalue().to_pybytes())
    packed_rows = pa.table(
        {
            BUNDLE: bundle_ids[starts[should_pack]],
            PACKED: pa.array(payloads, pa.binary()),
        }
    )
    plain_rows = totals.filter(np.repeat(~should_pack, lengths))
    return pa.concat_tables(
        [plain_rows, packed_rows], promote_options="default"
    ).combine_chunks()


def _unpack_totals(table: pa.Table) -> pa.Table:
    if PACKED not in table.column_names:
        return table
    plain_rows = table.drop_columns(PACKED).filter(table[PACKED].is_null())
    options = pa.ipc.IpcReadOptions(use_threads=False)
    unpacked = (
        pa.ipc.open_stream(payload.as_buffer(), options=options).read_all()
        for payload in table[PACKED].drop_null()
    )
    return pa.concat_tables(
        [plain_rows, *unpacked], promote_options="permissive"
    ).combine_chunks()


def _factorize(values: pa.ChunkedArray | np.ndarray) -> tuple[np.ndarray, int]:
    """Dictionary-encode the values and return their zero-based codes and the distinct count."""
    array = (
        pa.array(values) if isinstance(values, np.ndarray) else values.combine_chunks()
    )
    encoded = array.dictionary_encode(null_encoding="encode")
    return encoded.indices.to_numpy().astype(np.int64), len(encoded.dictionary)


def _explode_zones(pixels: pa.RecordBatch) -> pa.RecordBatch:
    zones = pixels[ZONE]
    if pa.types.is_integer(zones.type):
        return pixels
    return (
        pixels.drop_columns(ZONE)
        .take(pc.list_parent_indices(zones))
        .append_column(ZONE, pc.list_flatten(zones))
    )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of roughly ``target_rows`` rows."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _lookup_indices(values: pa.ChunkedArray, value_set: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set).to_numpy().astype(np.int64)


def _finite_or_null(values: np.ndarray) -> pa.Array:
    return pa.array(values, mask=~np.isfinite(values))
