"""Near-duplicate vectors by sorted projection passes.

Each pass gives every vector a key of concatenated random hashes (on which
side of random planes it lies) and sorts by it. Similar vectors agree in the
first bits and so stand close together; each is compared with its neighbours
in a window. How many passes that takes depends on how many vectors there are
and how dense they lie, and is measured on made-up partners of some of them.
The pairs found in all passes are joined into groups. Within a
group, the links of every vector are then counted exactly, block by block, so
a group of any size needs bounded memory and no pair is written out.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copperline.llm.graph import connected_components, local_components, shared_table

RECALL = 0.999
WINDOW = 256
KEY_BITS = 62
SEED = 7
# Vectors drawn to measure the density, partners made up and passes tried.
SAMPLE, PARTNERS, TRIALS = 20_000, 500, 100
# Members of a group that are compared with one another at once.
BLOCK_ROWS = 2048

ROW = ("turn", "vec_id", "size", "key", "unit")
LINK_OR_ROW = pa.schema([
    ("a", pa.int64()), ("b", pa.int64()), ("turn", pa.int32()), ("vec_id", pa.int64()), ("size", pa.int32()),
    ("key", pa.int64()), ("unit", pa.list_(pa.float64()))])


def _matrix(lists: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(lists), -1)


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose vector has a direction, scaled to length 1."""
    for batch in batches:
        ids, unit = [], []
        for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
            if vec_id is None or not vector.is_valid:
                continue
            x = vector.values.cast(pa.float64()).to_numpy(zero_copy_only=False)
            top = np.abs(x).max() if len(x) else 0.0
            if np.isfinite(top) and top > 0:
                x = x / top
                ids.append(vec_id)
                unit.append(x / np.sqrt(x @ x))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([len(x) for x in unit], pa.int32()),
             pa.array(unit, pa.list_(pa.float64()))], ["vec_id", "size", "unit"])


def _sort_keys(x: np.ndarray, turn: int) -> np.ndarray:
    planes = np.random.default_rng([SEED, turn]).standard_normal((x.shape[1], KEY_BITS))
    return ((x @ planes > 0) << np.arange(KEY_BITS)[::-1]).sum(1)


def passes_needed(x: np.ndarray, rows: int, least: float, recall: float, window: int) -> int:
    """How many passes find ``recall`` of the pairs with a similarity of just
    ``least``, among ``rows`` vectors of which ``x`` are a random sample.

    Some of the sample get a partner at that similarity. The share of trial
    passes that bring the two into one window tells each pair's chances."""
    one = x[:PARTNERS]
    away = np.random.default_rng(SEED).standard_normal(one.shape)
    away -= (away * one).sum(1, keepdims=True) * one
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-300)
    other = least * one + np.sqrt(max(0.0, 1 - least * least)) * away
    met = np.zeros(len(one))
    for turn in range(TRIALS):
        keys = _sort_keys(x, turn)
        ordered = np.sort(keys)
        low, high = np.sort([keys[:len(one)], _sort_keys(other, turn)], axis=0)
        between = np.searchsorted(ordered, high, "right") - np.searchsorted(ordered, low, "left")
        # With none of the sample between the two, their share of the gap counts.
        gap = np.interp(high, ordered, np.arange(len(x))) - np.interp(low, ordered, np.arange(len(x)))
        between = np.where(between > 1, between, gap)
        met += between * (rows / len(x)) <= window
    missed = 1 - (met + 0.5) / (TRIALS + 1)
    passes = 1
    while (missed ** passes).mean() > 1 - recall:
        passes += 1
    return passes


def _keys(passes: int):
    """The sort key of each vector in each pass."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                x = _matrix(rows.column(2))
                for turn in range(passes):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(x), turn, np.int32)), *rows.columns[:2], pa.array(_sort_keys(x, turn)),
                         rows.column(2)],
                        ["turn", "vec_id", "size", "key", "unit"])
    return keys


def _neighbours(window: int, least: float):
    """Links that connect what the similar pairs within the window connect,
    and the rows within a window of the partition's ends."""
    def link(ids: np.ndarray, x: np.ndarray) -> pa.RecordBatch:
        a, b = [], []
        for start in range(0, len(x), window):
            block = x[start:start + 2 * window]
            root = local_components(*np.nonzero(block[:window] @ block.T >= least), len(block))
            a.append(start + np.arange(len(block)))
            b.append(start + root)
        root = local_components(np.concatenate(a), np.concatenate(b), len(x))
        moved = ids != ids[root]
        return output(a=pa.array(ids[moved]), b=pa.array(ids[root[moved]]))

    def output(**columns: pa.Array) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays(
            [columns[f.name] if f.name in columns else pa.nulls(n, f.type) for f in LINK_OR_ROW], schema=LINK_OR_ROW)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, x, of = np.empty(0, np.int64), np.empty((0, 0)), None
        seen, last = 0, None
        for batch in batches:
            first = min(max(0, window - seen), len(batch))
            yield output(**dict(zip(ROW, batch.slice(0, first).columns)))
            seen += len(batch)
            rest = pa.Table.from_batches([batch.slice(first)])
            last = rest if last is None else pa.concat_tables([last, rest])
            last = last.slice(max(0, len(last) - window)).combine_chunks()
            groups = batch.column(0).to_numpy().astype(np.int64) << 32 | batch.column(2).to_numpy()
            edges = [0, *(np.nonzero(np.diff(groups))[0] + 1), len(groups)] if len(groups) else []
            for start, stop in itertools.pairwise(edges):
                new = _matrix(batch.column(4).slice(start, stop - start))
                if of != groups[start]:
                    ids, x, of = np.empty(0, np.int64), np.empty((0, new.shape[1])), groups[start]
                ids = np.concatenate([ids, batch.column(1).slice(start, stop - start).to_numpy()])
                x = np.concatenate([x, new])
                yield link(ids, x)
                ids, x = ids[-window:], x[-window:]
        for rows in last.to_batches() if last is not None else []:
            yield output(**dict(zip(ROW, rows.columns)))
    return links


def _block_counts(least: float):
    """For two blocks of a group, how many of the second each of the first is
    similar to."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, counts = [], []
            for one, other in zip(batch.column(0), batch.column(1)):
                x, y = (_matrix(side.values.field("unit")) for side in (one, other))
                ids.append(one.values.field("vec_id").to_numpy())
                counts.append((x @ y.T >= least).sum(1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.empty(0, np.int64), *v])) for v in (ids, counts)], ["vec_id", "n"])
    return count


def near_vectors(vectors: DataFrame, least: float = 0.95, recall: float = RECALL, window: int = WINDOW,
                 block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Group ``vec_id, embedding`` by cosine similarity of at least ``least``
    (in double precision).

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors it
    is linked with directly), ``component_id`` (smallest ``vec_id`` reachable
    over links) and ``kept`` (whether that is its own). A pair is missed if no
    pass brings it, or a chain of links, into one window; there are as many
    passes as it takes to find ``recall`` of the pairs that are just similar
    enough. All links within a group found are counted.

    Vectors that are null, empty, all zero or have null or non-finite parts
    link with nothing, nor do vectors of different lengths with each other. A
    repeated ``vec_id`` counts once, with its largest vector. A null
    ``vec_id`` links with nothing and has a null ``component_id``."""
    distinct = vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    units = shared_table(distinct.mapInArrow(_usable, "vec_id bigint, size int, unit array<double>"), "units")
    counts = {r["size"]: r["count"] for r in units.groupBy("size").count().collect()}
    sample = units.select("size", "unit").orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toArrow()
    drawn = sample.column("size").to_numpy()
    passes = max((passes_needed(
        _matrix(sample.filter(pa.array(drawn == size)).column("unit").combine_chunks()), counts[size], least, recall, window)
        for size in np.unique(drawn).tolist()), default=1)
    row = "turn int, vec_id bigint, size int, key bigint, unit array<double>"
    keyed = units.mapInArrow(_keys(passes), row)
    order = ("turn", "size", "key", "vec_id")
    neighbours = lambda ordered: ordered.mapInArrow(_neighbours(window, least), f"a bigint, b bigint, {row}")
    found = shared_table(neighbours(keyed.repartitionByRange(*order).sortWithinPartitions(*order)), "neighbours")
    # The rows at the ends of partitions, put together, have the pairs across.
    ends = found.where("turn is not null").select(*ROW).repartition("turn", "size").sortWithinPartitions(*order)
    links = found.union(neighbours(ends)).where("a is not null").select("a", "b")
    groups = connected_components(links.distinct())

    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("blocks"))
    members = groups.join(sizes, "component").join(units, F.col("id") == F.col("vec_id")).select(
        "component", "blocks", F.pmod(F.xxhash64("vec_id"), "blocks").alias("block"), F.struct("vec_id", "unit").alias("v"))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    one = members.select("component", F.col("block").alias("i"), every.alias("j"), F.lit(True).alias("first"), "v")
    other = members.select("component", every.alias("i"), F.col("block").alias("j"), F.lit(False).alias("first"), "v")
    met = one.union(other).groupBy("component", "i", "j").agg(
        F.collect_list(F.when(F.col("first"), F.col("v"))).alias("one"),
        F.collect_list(F.when(~F.col("first"), F.col("v"))).alias("other"))
    counts = met.select("one", "other").mapInArrow(_block_counts(least), "vec_id bigint, n bigint")
    linked = counts.groupBy("vec_id").agg((F.sum("n") - 1).alias("n")).join(
        groups.withColumnRenamed("id", "vec_id"), "vec_id")
    return vectors.select(F.col("vec_id").cast("bigint")).join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"))
