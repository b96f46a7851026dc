"""Find benchmark passages in a training corpus with one FM-index per shard of documents.

Each task turns a few megabytes of documents into a word-level FM-index: a
Burrows-Wheeler transform held in a wavelet matrix, with every eighth suffix
position kept.  All benchmark windows are searched backwards through it at
once, occurrences are located from the sampled positions, and overlapping
occurrences merge into the spans to remove.

Words outside the benchmark cannot take part in a match, so stretches of
benchmark words shorter than the shortest window are left out of the index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.byte_words import ALPHANUMERIC, Words, chunks, text_buffer
from ledgerloom.sources.scratch import stored

WINDOW = 13
SAMPLE_STEP = 8
SHARD_BYTES = 8 << 20
#: Benchmarks beyond this many characters are searched in several passes.
PASS_CHARS = 16 << 20
SPANS = "array<struct<first_word:bigint,end_word:bigint,start:bigint,end:bigint>>"


class FmIndex:
    """FM-index of a sequence of symbols from 1 up that ends in its only 0."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.size = len(symbols)
        order = suffix_order(symbols)
        transformed = symbols[order - 1]
        counts = np.bincount(symbols, minlength=alphabet)
        self.smaller = np.concatenate([[0], np.cumsum(counts)])
        self.marked = order % SAMPLE_STEP == 0
        self.samples = order[self.marked]
        self.marks_before = np.concatenate([[0], np.cumsum(self.marked)])
        self.bits = max(1, int(alphabet - 1).bit_length())
        self.ones, self.zeros = [], []
        level = transformed
        for bit in reversed(range(self.bits)):
            high = (level >> bit) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(high)]).astype(np.int32))
            self.zeros.append(self.size - int(self.ones[-1][-1]))
            level = np.concatenate([level[high == 0], level[high == 1]])
        self.begins = self._descend(np.arange(alphabet), np.zeros(alphabet, np.int64))

    def _descend(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        for depth, (ones, zeros) in enumerate(zip(self.ones, self.zeros, strict=True)):
            before = ones[row]
            row = np.where((symbol >> (self.bits - 1 - depth)) & 1, zeros + before, row - before)
        return row

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each row."""
        return self._descend(symbol, row) - self.begins[symbol]

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row range of the suffixes that begin with each pattern; patterns are right-aligned rows."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), self.size, np.int64)
        for back in range(1, patterns.shape[1] + 1):
            live = np.flatnonzero((high > low) & (lengths >= back))
            symbol = patterns[live, -back]
            low[live] = self.smaller[symbol] + self.rank(symbol, low[live])
            high[live] = self.smaller[symbol] + self.rank(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of the suffixes in the given rows, by stepping back to a sampled one."""
        found = np.empty(len(rows), np.int64)
        walking, row, steps = np.arange(len(rows)), rows.copy(), 0
        while len(walking):
            done = self.marked[row]
            found[walking[done]] = self.samples[self.marks_before[row[done]]] + steps
            walking, row, steps = walking[~done], row[~done], steps + 1
            symbol, at = np.zeros(len(row), np.int64), row
            for ones, zeros in zip(self.ones, self.zeros, strict=True):
                before = ones[at]
                bit = ones[at + 1] - before
                at = np.where(bit, zeros + before, at - before)
                symbol = symbol * 2 + bit
            row = self.smaller[symbol] + at - self.begins[symbol]
        return found


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order (rotations of a sequence that ends in its only 0)."""
    size = len(symbols)
    rank, width = symbols.astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while True:
        key = rank * (size + 1 + int(rank.max())) + np.roll(rank, -width)
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        fresh = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        rank = np.empty(size, np.int64)
        rank[order] = fresh
        width *= 2
        if fresh[-1] == size - 1 or width >= size:
            return order


class Windows:
    """The distinct word windows of benchmark items, as symbols, and the items of each window."""

    def __init__(self, items: list[tuple[str, str | None]], size: int = WINDOW):
        data, offsets = text_buffer(pa.array([text or "" for _, text in items], pa.large_string()))
        words = Words(data, offsets, ALPHANUMERIC)
        self.vocabulary, symbols = np.unique(words.hashes(), return_inverse=True)
        owners: dict[tuple[int, ...], list[str]] = {}
        for (name, _), begin, end in zip(items, words.first[:-1], words.first[1:], strict=True):
            for at in range(begin, max(end - size, begin - (begin == end)) + 1):
                owners.setdefault(tuple((symbols[at : min(at + size, end)] + 1).tolist()), []).append(name)
        self.items = [sorted(set(names)) for names in owners.values()]
        self.lengths = np.array([len(w) for w in owners], np.int64)
        self.patterns = np.zeros((len(owners), size), np.int64)
        for row, window in enumerate(owners):
            self.patterns[row, size - len(window) :] = window


def search_shard(texts: pa.Array, windows: Windows) -> list[dict]:
    """For each text its word count, removal spans in code points, hit words and matching items."""
    data, offsets = text_buffer(texts)
    words = Words(data, offsets, ALPHANUMERIC)
    found = [{"n_words": int(n), "n_hit": 0, "items": [], "spans": []} for n in np.diff(words.first)]
    if not len(words.starts) or not len(windows.items):
        return found
    hashes = words.hashes()
    at = np.minimum(np.searchsorted(windows.vocabulary, hashes), len(windows.vocabulary) - 1)
    symbol = np.where(windows.vocabulary[at] == hashes, at + 1, 0)
    # Stretches of known words within one text that can hold the shortest window.
    breaks = np.zeros(len(symbol) + 1, bool)
    breaks[words.first] = True
    known = symbol > 0
    begins = np.flatnonzero(known & (breaks[:-1] | ~np.concatenate([[False], known[:-1]])))
    ends = np.flatnonzero(known & (breaks[1:] | ~np.concatenate([known[1:], [False]]))) + 1
    long = ends - begins >= windows.lengths.min()
    begins, ends = begins[long], ends[long]
    if not len(begins):
        return found
    sizes = ends - begins + 1
    place = np.cumsum(sizes) - sizes
    source = np.arange(sizes.sum()) + np.repeat(begins - place, sizes)
    indexed = symbol[np.minimum(source, len(symbol) - 1)]
    indexed[place + sizes - 1] = len(windows.vocabulary) + 1
    indexed[-1] = 0
    index = FmIndex(indexed, len(windows.vocabulary) + 2)
    low, high = index.search(windows.patterns, windows.lengths)
    many = high - low
    if not many.sum():
        return found
    window = np.repeat(np.arange(len(many)), many)
    rows = np.arange(many.sum()) + np.repeat(low - (np.cumsum(many) - many), many)
    word = source[index.locate(rows)]
    depth = np.zeros(len(symbol) + 1, np.int64)
    np.add.at(depth, word, 1)
    np.add.at(depth, word + windows.lengths[window], -1)
    hit = np.cumsum(depth[:-1]) > 0
    text = np.searchsorted(words.first, word, "right") - 1
    pairs = np.unique(text * len(many) + window)
    for i, w in zip((pairs // len(many)).tolist(), (pairs % len(many)).tolist(), strict=True):
        found[i]["items"].extend(windows.items[w])
    for i in np.unique(text).tolist():
        first, last = words.first[i], words.first[i + 1]
        flags = np.concatenate([[0], hit[first:last], [0]]).astype(np.int8)
        edges = np.flatnonzero(np.diff(flags)).reshape(-1, 2) + first
        lead = np.cumsum((data[offsets[i] : offsets[i + 1]] & 0xC0) != 0x80)
        count = np.concatenate([[0], lead])
        found[i] |= {
            "n_hit": int(hit[first:last].sum()),
            "items": sorted(set(found[i]["items"])),
            "spans": [
                {
                    "first_word": int(a - first),
                    "end_word": int(b - first),
                    "start": int(count[words.starts[a] - offsets[i]]),
                    "end": int(count[words.ends[b - 1] - offsets[i]]),
                }
                for a, b in edges.tolist()
            ],
        }
    return found


def _passes(benchmark: DataFrame, item_column: str, text_column: str) -> Iterator[list[tuple[str, str | None]]]:
    part, chars = [], 0
    for name, text in benchmark.select(F.col(item_column).cast("string"), text_column).toLocalIterator():
        part.append((name, text))
        chars += len(text or "")
        if chars >= PASS_CHARS:
            yield part
            part, chars = [], 0
    yield part


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    benchmark_text: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """Where benchmark passages of ``window`` words occur in each document.

    Returns one row per document row: its id, ``n_words``, ``n_hit`` (words inside any
    occurrence), ``items`` (benchmark items found, sorted as strings) and ``spans``
    (what to remove: words from first_word up to end_word, code points from start up to end).  Words
    are alphanumeric runs, compared with A-Z in lower case.  An item shorter than the
    window counts as one window; null and empty texts have no words and match nothing.

    The benchmark is a query set: it is sent to the tasks in parts of at most
    ``PASS_CHARS`` characters (or one item), each searched against all documents.
    With several parts, documents are stored with a number for each row, so that rows
    that repeat an id or have none stay apart.
    """
    schema = f"row bigint, id {docs.schema[id_column].dataType.simpleString()}, n_words bigint, n_hit bigint, items array<string>, spans {SPANS}"
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def search(rows: DataFrame, part: list[tuple[str, str | None]]) -> DataFrame:
        sent = docs.sparkSession.sparkContext.broadcast(Windows(part, window))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in chunks(batches, "text", SHARD_BYTES):
                found = search_shard(shard.column("text"), sent.value)
                columns = {k: pa.array([x[k] for x in found], t) for k, t in _ARROW.items()}
                yield pa.RecordBatch.from_pydict({"row": shard.column("row"), "id": shard.column("id"), **columns})

        return rows.mapInArrow(run, schema)

    parts = _passes(benchmark, item_column, benchmark_text)
    first, second = next(parts), next(parts, None)
    if second is None:
        found = search(source.withColumn("row", F.lit(0).cast("bigint")), first)
    else:
        rows = stored(source.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
        found = stored(search(rows, first), "benchmark-hits")
        for part in (second, *parts):
            found = found.unionByName(stored(search(rows, part), "benchmark-hits"))
        found = _merged(found)
    return found.drop("row").withColumnRenamed("id", id_column)


_ARROW = {
    "n_words": pa.int64(),
    "n_hit": pa.int64(),
    "items": pa.list_(pa.string()),
    "spans": pa.list_(pa.struct([(name, pa.int64()) for name in ("first_word", "end_word", "start", "end")])),
}


def _merged(found: DataFrame) -> DataFrame:
    """One row per document row from the rows of several passes, overlapping spans joined."""

    def add(spans: Column, span: Column) -> Column:
        last = F.try_element_at(spans, F.lit(-1))
        joined = F.struct(
            last["first_word"].alias("first_word"),
            F.greatest(last["end_word"], span["end_word"]).alias("end_word"),
            last["start"].alias("start"),
            F.greatest(last["end"], span["end"]).alias("end"),
        )
        touches = (F.size(spans) > 0) & (last["end_word"] >= span["first_word"])
        return F.when(touches, F.concat(F.slice(spans, 1, F.size(spans) - 1), F.array(joined))).otherwise(F.concat(spans, F.array(span)))

    together = found.groupBy("row", "id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
    )
    spans = F.aggregate("spans", F.array().cast(SPANS), add)
    return together.withColumn("spans", spans).select(
        "id",
        "n_words",
        F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, x: n + x["end_word"] - x["first_word"]).alias("n_hit"),
        "items",
        "spans",
    )
