"""Sum, for every text of a corpus, what a large table holds under the keys found in it.

The table may be larger than one machine's memory.  All tasks know its most frequent
keys and a bitmap of the others.  What a text asks for beyond that is dealt by key into
shards, each of which meets its part of the table.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.byte_words import chunks, mix

#: Keys that all tasks know, at most.
FREQUENT = 1 << 20
#: Keys of this many occurrences or more count as equally frequent.
_OFTEN = 10_000
#: Places for frequent keys; of several with one place the most frequent takes it.
PLACES = 1 << 21
#: Bits of the bitmap for each key, and in all (64 MB).
BITS_PER_KEY, MOST_BITS = 16, 1 << 29
#: Keys of the table that one shard takes.
SHARD_KEYS = 1_000_000

#: The keys of some texts, the number of each one's text, and its kind.
Found = tuple[np.ndarray, np.ndarray, np.ndarray]


class KeyFilter:
    """A bitmap that holds all keys of a table, and lets few others pass while it is not full."""

    def __init__(self, keys: DataFrame, rows: int):
        self.bits = min(MOST_BITS, max(1 << 15, 1 << (BITS_PER_KEY * rows).bit_length()))
        # Spark counts places and buckets from 1.
        place = F.pmod("key", F.lit(self.bits)) + 1
        parts = keys.groupBy(F.bitmap_bucket_number(place)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)))
        self.bitmap = np.zeros((self.bits >> 15, 4096), np.uint8)
        for part, held in parts.toLocalIterator():
            self.bitmap[part - 1] = np.frombuffer(held, np.uint8)
        self.bitmap = self.bitmap.ravel()

    # Broadcasts lie on the disk of every executor; most bits are unset, so they are sent packed.
    def __getstate__(self) -> tuple[int, bytes]:
        return self.bits, zlib.compress(self.bitmap, 1)

    def __setstate__(self, state: tuple[int, bytes]) -> None:
        self.bits, self.bitmap = state[0], np.frombuffer(zlib.decompress(state[1]), np.uint8)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        place = keys & (self.bits - 1)
        return (self.bitmap[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


class FrequentKeys:
    """Values of frequent keys, each at the place that its hash names."""

    def __init__(self, frequent: pa.Table):
        self._place(*(frequent.sort_by("n").column(x).to_numpy() for x in ("key", "value")))

    def _place(self, key: np.ndarray, value: np.ndarray) -> None:
        self.keys, self.values = np.zeros(PLACES, np.int64), np.zeros(PLACES)
        # Place 0 holds a key that belongs elsewhere, so that an empty place matches no key.
        self.keys[0] = 1
        at = self._places(key)
        self.keys[at], self.values[at] = key, value

    # Only places in use are sent.
    def __getstate__(self) -> tuple[np.ndarray, np.ndarray]:
        used = self.keys != 0
        used[0] = self.keys[0] != 1
        return self.keys[used], self.values[used]

    def __setstate__(self, state: tuple[np.ndarray, np.ndarray]) -> None:
        self._place(*state)

    def _places(self, keys: np.ndarray) -> np.ndarray:
        return keys & (PLACES - 1)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are known, and their values."""
        at = self._places(keys)
        return self.keys[at] == keys, self.values[at]


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each pair of keys."""
    return mix(mix(first.view(np.uint64)) + second.view(np.uint64)).view(np.int64)


def _least_frequent(table: DataFrame) -> int:
    """The least number of occurrences that ``FREQUENT`` keys at most have or exceed."""
    room, least = FREQUENT, _OFTEN + 1
    for n, keys in table.groupBy(F.least("n", F.lit(_OFTEN)).alias("n")).count().orderBy(F.desc("n")).collect():
        room -= keys
        if room < 0:
            break
        least = n
    return least


def _packed(shards: int, keys: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """Keys and what belongs to them, dealt into shards and sorted by key: (shard, keys, columns)."""
    shard = keys % shards
    order = np.lexsort((keys, shard))
    ends = np.cumsum(np.bincount(shard, minlength=shards)).tolist()
    for i, (a, b) in enumerate(zip([0, *ends], ends, strict=False)):
        if b > a:
            part = order[a:b]
            yield i, keys[part], *(x[part] for x in columns)


def _rows(packed: list[tuple], *columns: str) -> pa.RecordBatch:
    found = zip(*packed, strict=True) if packed else ((),) * (1 + len(columns))
    types = (pa.int64(), *(pa.binary(),) * len(columns))
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(found, types, strict=True)], ["shard", *columns])


def key_sums(texts: DataFrame, table: DataFrame, find: Callable[[pa.Array], Found], kinds: int = 1) -> DataFrame:
    """For each row of ``texts`` (id, text) and each kind of key, numbered from 0, what the table holds.

    ``table`` is stored and holds (key, n, value), each key once; ``n`` says how often it
    may be asked for.  Values are doubles, or floats, which take less room as they move.  Returns id and per kind i ``keys_i`` (how many keys a text has),
    ``hits_i`` (how many of them are in the table) and ``sum_i`` (of their values).
    """
    context = texts.sparkSession.sparkContext
    rows, often = table.count(), F.col("n") >= _least_frequent(table)
    sent = context.broadcast((FrequentKeys(table.where(often).select("key", "n", "value").toArrow()), KeyFilter(table, rows)))
    shards = max(1, round(rows / SHARD_KEYS))
    value_type = np.float32 if table.schema["value"].dataType.typeName() == "float" else np.float64
    id_type = texts.schema["id"].dataType.simpleString()
    source = texts.select(F.xxhash64("id", "text").alias("ref"), "id", "text")
    sums = [f"{name}_{kind}" for kind in range(kinds) for name in ("hits", "sum")]
    counts = [f"keys_{kind}" for kind in range(kinds)]

    def summed(slot: np.ndarray, value: np.ndarray, texts: int) -> dict[str, np.ndarray]:
        hits, total = np.bincount(slot, minlength=texts * kinds), np.bincount(slot, value, texts * kinds).astype(float)
        return {f"{name}_{kind}": x[kind::kinds] for kind in range(kinds) for name, x in (("hits", hits), ("sum", total))}

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, _ = sent.value
        for chunk in chunks(batches, "text"):
            keys, text, kind = find(chunk.column("text"))
            slot, size = text * kinds + kind, chunk.num_rows
            known, value = frequent.look_up(keys)
            many = np.bincount(slot, minlength=size * kinds)
            found = {f"keys_{i}": many[i::kinds] for i in range(kinds)} | summed(slot[known], value[known], size)
            yield pa.RecordBatch.from_pydict({"ref": chunk.column("ref"), "id": chunk.column("id"), **found})

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, held = sent.value
        for chunk in chunks(batches, "text"):
            keys, text, kind = find(chunk.column("text"))
            far = np.flatnonzero(held.may_hold(keys))
            far = far[~frequent.look_up(keys[far])[0]]
            refs, packed = chunk.column("ref").to_numpy(), []
            for shard, keys, slot in _packed(shards, keys[far], text[far] * kinds + kind[far]):
                # Each document is named once; keys refer to it by a small number.
                used, number = np.unique(slot, return_inverse=True)
                width = 2 if len(used) <= 1 << 16 else 4
                packed.append((shard, keys.tobytes(), number.astype(f"u{width}").tobytes(), refs[used // kinds].tobytes(), (used % kinds).astype(np.uint8).tobytes()))
            yield _rows(packed, "keys", "numbers", "refs", "kinds")

    def unknown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, value = (batch.column(x).to_numpy() for x in ("key", "value"))
            rare = ~sent.value[0].look_up(keys)[0]
            yield _rows([(shard, keys.tobytes(), value.tobytes()) for shard, keys, value in _packed(shards, keys[rare], value[rare])], "keys", "values")

    def meet(asked: pa.Table, held: pa.Table) -> pa.Table:
        known, value = (np.frombuffer(b"".join(held.column(x).to_pylist()), kind) for x, kind in (("keys", np.int64), ("values", value_type)))
        order = np.argsort(known)
        known, value = known[order], value[order]
        found = [(np.zeros(0, np.int64), {x: np.zeros(0) for x in sums})]
        for keys, numbers, refs, kind in zip(*(asked.column(x).to_pylist() for x in ("keys", "numbers", "refs", "kinds")), strict=True):
            if not len(known):
                break
            keys, refs = np.frombuffer(keys, np.int64), np.frombuffer(refs, np.int64)
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            hit = known[at] == keys
            slot = np.arange(len(refs)) * kinds + np.frombuffer(kind, np.uint8)
            number = np.frombuffer(numbers, f"u{len(numbers) // len(keys)}")
            found.append((refs, summed(slot[number[hit]], value[at[hit]], len(refs))))
        columns = {x: np.concatenate([part[x] for _, part in found]) for x in sums}
        return pa.table({"ref": np.concatenate([refs for refs, _ in found]), **{x: pa.array(v, pa.float64()) for x, v in columns.items()}})

    bigints = ", ".join(f"{x} {'double' if x.startswith('sum') else 'bigint'}" for x in counts + sums)
    here = source.mapInArrow(near, f"ref bigint, id {id_type}, {bigints}")
    wanted = source.mapInArrow(asked, "shard bigint, keys binary, numbers binary, refs binary, kinds binary").groupBy("shard")
    rest = table.select("key", "value").mapInArrow(unknown, "shard bigint, keys binary, values binary").groupBy("shard")
    there = wanted.cogroup(rest).applyInArrow(meet, ", ".join(["ref bigint", *(f"{x} double" for x in sums)]))
    more = there.groupBy("ref").agg(*(F.sum(x).alias(f"more_{x}") for x in sums))
    # Rows that repeat both id and text asked for the same keys; each takes its part.
    copies = source.groupBy("ref").agg(F.count("*").alias("copies")).where("copies > 1")
    joined = here.join(more, "ref", "left").join(copies, "ref", "left")
    share = {x: F.coalesce(F.col(f"more_{x}") / F.coalesce("copies", F.lit(1)), F.lit(0.0)) for x in sums}
    return joined.select("id", *counts, *((F.col(x) + share[x]).cast("double" if x.startswith("sum") else "bigint").alias(x) for x in sums))
