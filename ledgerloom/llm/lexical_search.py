"""Rank all documents of a corpus for a set of queries with Block-Max MaxScore.

Each task indexes the documents it reads, a few megabytes at a time.  A posting list is
packed in blocks, each of which tells the most that one of its documents can gain.
While a query runs, its best scores so far set a threshold:

1. Terms whose bounds over the whole list stay below the threshold even together
   are non-essential: no document is worth ranking for them alone.
2. Documents of the essential lists are candidates.  In each non-essential list the
   bound of the block that may hold a candidate is added first; candidates that fall
   short are dropped before the block is unpacked.

The best documents of a task carry over from one index to the next, so later ones are
mostly skipped.  Finally the lists of all tasks are merged.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.byte_words import ALPHANUMERIC, Words, chunks, text_buffer

BEST = 20
BLOCK_POSTINGS = 64
#: Postings that one index holds.
SHARD_POSTINGS = 2_000_000
#: Query texts beyond this many characters are answered in several passes.
PASS_CHARS = 4 << 20
#: First merges of one query's results run side by side.
MERGES = 32
_DOCUMENTS, _WORDS = -1, -2


class Queries:
    """The terms of each query, by their place in the sorted vocabulary, and how often it repeats them."""

    def __init__(self, items: list[tuple[Any, str | None]]):
        self.names = [name for name, _ in items]
        words = Words(*text_buffer(pa.array([text for _, text in items], pa.large_string())), ALPHANUMERIC)
        self.vocabulary, terms = np.unique(words.hashes(), return_inverse=True)
        self.terms = [np.unique(terms[a:b], return_counts=True) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]


class Weights:
    """What ranking needs to know of the whole corpus: its size, and the weight of every query term."""

    def __init__(self, documents: int, words: int, holding: np.ndarray):
        self.documents, self.words = documents, words
        self.terms = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)

    def lengths(self, words: np.ndarray) -> np.ndarray:
        """How long documents are against the mean, as the scores take it."""
        return 100 - 25 + 25 * words * self.documents // max(self.words, 1)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class PackedBlocks:
    """Blocks of whole numbers, each held in the fewest bytes that fit its largest."""

    def __init__(self, values: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        self.sizes = sizes
        self.width = np.searchsorted([1 << 8, 1 << 16], np.maximum.reduceat(values, starts), "right")
        self.pools, self.starts = [], np.zeros(len(sizes), np.int64)
        for i, kind in enumerate((np.uint8, np.uint16, np.uint32)):
            mine = self.width == i
            self.pools.append(values[np.repeat(mine, sizes)].astype(kind))
            self.starts[mine] = np.cumsum(sizes[mine]) - sizes[mine]

    def unpack(self, blocks: np.ndarray) -> np.ndarray:
        sizes, width = self.sizes[blocks], self.width[blocks]
        place = np.cumsum(sizes) - sizes
        found = np.empty(sizes.sum(), np.int64)
        for i, pool in enumerate(self.pools):
            mine = width == i
            found[_ranges(place[mine], sizes[mine])] = pool[_ranges(self.starts[blocks[mine]], sizes[mine])]
        return found


class Index:
    """Block-compressed posting lists of one shard of documents."""

    def __init__(self, ids: list, lengths: np.ndarray, term: np.ndarray, doc: np.ndarray, tf: np.ndarray, weights: Weights):
        self.ids, self.lengths, self.weights = ids, lengths, weights.terms
        order = np.argsort(term, kind="stable")
        term, doc, tf = term[order], doc[order], tf[order]
        held = np.bincount(term, minlength=len(self.weights))
        blocks = -(-held // BLOCK_POSTINGS)
        #: Blocks of term t are self.blocks[t] up to self.blocks[t + 1].
        self.blocks = np.concatenate([[0], np.cumsum(blocks)])
        of = np.repeat(np.arange(len(held)), blocks)
        nth = np.arange(len(of)) - self.blocks[of]
        starts = (np.cumsum(held) - held)[of] + nth * BLOCK_POSTINGS
        sizes = np.minimum(held[of] - nth * BLOCK_POSTINGS, BLOCK_POSTINGS)
        self.first, self.last = doc[starts], doc[starts + sizes - 1]
        self.highest = np.maximum.reduceat(self._gain(term, doc, tf), starts)
        self.docs = PackedBlocks(doc - np.repeat(self.first, sizes), starts, sizes)
        self.tf = PackedBlocks(tf, starts, sizes)

    def _gain(self, term: np.ndarray | int, doc: np.ndarray, tf: np.ndarray) -> np.ndarray:
        return self.weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * self.lengths[doc]))

    def _unpack(self, term: int, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of some blocks of a term, and what each gains."""
        doc = self.docs.unpack(blocks) + np.repeat(self.first[blocks], self.docs.sizes[blocks])
        return doc, self._gain(term, doc, self.tf.unpack(blocks))

    def search(self, terms: np.ndarray, repeats: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray]:
        """All documents that score ``threshold`` or more, with their scores."""
        held = self.blocks[terms + 1] > self.blocks[terms]
        terms, repeats = terms[held], repeats[held]
        bounds = np.array([self.highest[self.blocks[t] : self.blocks[t + 1]].max() for t in terms.tolist()], np.int64) * repeats
        order = np.argsort(bounds, kind="stable")
        terms, repeats = terms[order].tolist(), repeats[order].tolist()
        below = np.concatenate([[0], np.cumsum(bounds[order])])
        essential = int(np.searchsorted(below[1:], threshold))
        scores = np.zeros(len(self.lengths), np.int64)
        for t, times in zip(terms[essential:], repeats[essential:], strict=True):
            doc, gain = self._unpack(t, np.arange(self.blocks[t], self.blocks[t + 1]))
            scores[doc] += times * gain
        found = np.flatnonzero((scores > 0) & (scores + below[essential] >= threshold))
        for i in reversed(range(essential)):
            if not len(found):
                break
            t, times = terms[i], repeats[i]
            low, high = int(self.blocks[t]), int(self.blocks[t + 1])
            block = low + np.searchsorted(self.last[low:high], found)
            inside = block < high
            inside[inside] = self.first[block[inside]] <= found[inside]
            bound = np.zeros(len(found), np.int64)
            bound[inside] = times * self.highest[block[inside]]
            near = scores[found] + bound + below[i] >= threshold
            found, block = found[near], block[near & inside]
            doc, gain = self._unpack(t, np.unique(block))
            known = scores[doc] > 0
            scores[doc[known]] += times * gain[known]
            found = found[scores[found] + below[i] >= threshold]
        return found, scores[found]


def _postings(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, and its query terms: text, term and how often."""
    words = Words(*text_buffer(texts), ALPHANUMERIC)
    counts = np.diff(words.first)
    if not len(vocabulary):
        return counts, *(np.zeros(0, np.int64) for _ in range(3))
    hashes = words.hashes()
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = vocabulary[at] == hashes
    pairs, tf = np.unique(np.repeat(np.arange(len(counts)), counts)[known] * len(vocabulary) + at[known], return_counts=True)
    return counts, pairs // len(vocabulary), pairs % len(vocabulary), tf


def _weights(source: DataFrame, queries: Queries) -> Weights:
    """Count documents, words and the documents that hold each query term."""
    sent = source.sparkSession.sparkContext.broadcast(queries.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = words = 0
        holding = np.zeros(len(sent.value), np.int64)
        for chunk in chunks(batches, "text"):
            counts, _, term, _ = _postings(chunk.column("text"), sent.value)
            documents += int((counts > 0).sum())
            words += int(counts.sum())
            holding += np.bincount(term, minlength=len(holding))
        term = np.flatnonzero(holding)
        yield pa.RecordBatch.from_pydict({"term": np.concatenate([term, [_DOCUMENTS, _WORDS]]), "n": np.concatenate([holding[term], [documents, words]])})

    found = dict(source.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect())
    return Weights(found.get(_DOCUMENTS, 0), found.get(_WORDS, 0), np.array([found.get(t, 0) for t in range(len(queries.vocabulary))]))


class _Best:
    """The best documents of each query among the shards that one task has seen."""

    def __init__(self, queries: Queries, weights: Weights, best: int):
        self.queries, self.weights, self.best = queries, weights, best
        self.kept: list[list[tuple]] = [[] for _ in queries.names]

    def add(self, shard: list[tuple]) -> None:
        """Index the postings of some chunks and run all queries."""
        sizes = [len(ids) for ids, *_ in shard]
        doc = [part[2] + before for part, before in zip(shard, np.cumsum([0, *sizes[:-1]]).tolist(), strict=True)]
        term, tf = (np.concatenate([part[i] for part in shard]) for i in (3, 4))
        if not len(term):
            return
        lengths = self.weights.lengths(np.concatenate([part[1] for part in shard]))
        index = Index([x for ids, *_ in shard for x in ids], lengths, term, np.concatenate(doc), tf, self.weights)
        for i, (terms, repeats) in enumerate(self.queries.terms):
            kept = self.kept[i]
            found, scores = index.search(terms, repeats, -kept[-1][0] if len(kept) == self.best else 1)
            if len(found) > self.best:
                high = scores >= np.partition(scores, -self.best)[-self.best]
                found, scores = found[high], scores[high]
            named = [(-score, index.ids[at] is not None, index.ids[at]) for at, score in zip(found.tolist(), scores.tolist(), strict=True)]
            self.kept[i] = heapq.nsmallest(self.best, kept + named)


def _passes(queries: DataFrame, item_column: str, text_column: str) -> Iterator[list[tuple[Any, str | None]]]:
    part, chars = [], 0
    for name, text in queries.select(item_column, text_column).toLocalIterator():
        part.append((name, text))
        chars += len(text or "")
        if chars >= PASS_CHARS:
            yield part
            part, chars = [], 0
    if part:
        yield part


def _first(rows: DataFrame, best: int, *by: str) -> DataFrame:
    """The best rows of each group, with their rank."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def search(
    docs: DataFrame,
    queries: DataFrame,
    best: int = BEST,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    query_text: str = "text",
) -> DataFrame:
    """The ``best`` documents of the whole corpus for each query.

    Terms are alphanumeric runs with A-Z in lower case.  A document gains for each term
    of the query, the more the rarer the term is in the corpus and the larger its
    share of the document.  Returns the item's and the document's id, ``rank`` from 1 and
    ``score`` (above 0); equal scores are ranked by ascending id, a null one first.
    Rows that repeat an id are ranked each by itself, and so are queries.  Null and empty texts
    match nothing.

    The queries are sent to the tasks in parts of at most ``PASS_CHARS`` characters
    (or one query); each part reads the documents twice, to count and to rank.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kinds = {"item": queries.schema[item_column].dataType.simpleString(), "id": docs.schema[id_column].dataType.simpleString()}
    schema = f"query bigint, item {kinds['item']}, id {kinds['id']}, score bigint"

    def ranked(number: int, part: list[tuple[Any, str | None]]) -> DataFrame:
        asked = Queries(part)
        sent = docs.sparkSession.sparkContext.broadcast((asked, _weights(source, asked)))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, weights = sent.value
            found, shard, postings = _Best(known, weights, best), [], 0
            for chunk in chunks(batches, "text"):
                shard.append((chunk.column("id").to_pylist(), *_postings(chunk.column("text"), known.vocabulary)))
                postings += len(shard[-1][2])
                if postings >= SHARD_POSTINGS:
                    found.add(shard)
                    shard, postings = [], 0
            if shard:
                found.add(shard)
            rows = [(number + i, known.names[i], name, -order) for i, kept in enumerate(found.kept) for order, _, name in kept]
            columns = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], ["query", "item", "id", "score"])

        types = [pa.int64(), _arrow_type(queries, item_column), _arrow_type(docs, id_column), pa.int64()]
        return source.mapInArrow(run, schema)

    found, number = None, 0
    for part in _passes(queries, item_column, query_text):
        rows = ranked(number, part)
        found, number = rows if found is None else found.unionByName(rows), number + len(part)
    if found is None:
        found = docs.sparkSession.createDataFrame([], schema)
    parts = found.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(MERGES)))
    merged = _first(_first(parts, best, "query", "part").drop("rank", "part"), best, "query")
    return merged.select(F.col("item").alias(item_column), "rank", F.col("id").alias(id_column), "score")


def _arrow_type(df: DataFrame, column: str) -> pa.DataType:
    return df.select(column).limit(0).toArrow().schema.field(0).type
