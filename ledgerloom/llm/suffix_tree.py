"""Score texts with a probabilistic suffix tree over words.

A state of the tree is a context: the one or more words before the next.  Level by level,
longer contexts are counted, and one is kept only when its next words diverge from
those of its own suffix: every occurrence is predicted from all the others, once with
and once without the longer context, and the longer one must win.

Next words are smoothed by absolute discounting: each different word seen after a
context gives up one count, and the next shorter state shares out what is freed.  So
words seen once after a context need not be stored, and a text's log-probability is a
sum: the word's own share, and for each state it passes what that state frees and what the
pair gains.  The longest state decides, through the shorter ones it falls back on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.byte_words import BLANK_SEPARATED, Words, chunks, mix, text_buffer
from ledgerloom.llm.key_sums import Found, KeyFilter, key_sums, pair_keys
from ledgerloom.operators.joins import spread_join
from ledgerloom.sources.scratch import Scratch, stored

#: Words of the longest context.
DEPTH = 2
#: Contexts are kept when they gain more than this, in nats over all their occurrences.
LEAST_GAIN = 0.0
#: Rows of frequent keys that joins send to all tasks, at most.
FREQUENT = 1 << 20
_TEXT_BYTES = 1 << 21
#: Stands for the end of every text.
_END = np.int64(0x5EED0FE0D)
_STATE = np.uint64(0xA5A5F00D12345677)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text and one end, as hashes, and the text of each."""
    words = Words(*text_buffer(texts), BLANK_SEPARATED)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first) + 1)
    return np.insert(words.hashes().view(np.int64), words.first[1:], _END), text


def _level(shorter: np.ndarray, text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Contexts of ``depth`` words with the word after them.

    Given the keys of word sequences of that length, returns for each one that has a word
    before it in its text: the context's key, the sequence's own key, the key of both
    together, and the text.
    """
    inside = text[1:] == text[:-1]
    context, lower = shorter[:-1][inside], shorter[1:][inside]
    return context, lower, pair_keys(context, lower), text[1:][inside]


def _state_keys(contexts: np.ndarray) -> np.ndarray:
    """Keys under which the tree holds what a context frees, apart from the same words as a sequence."""
    return mix(contexts.view(np.uint64) ^ _STATE).view(np.int64)


def _known(rows: DataFrame, column: str, table: DataFrame, total: int) -> DataFrame:
    """Join rows with the table's row for ``column``; those of frequent keys do not move."""
    return spread_join(rows, table.withColumnRenamed("key", column), [column], "uses", total, FREQUENT).drop("uses")


def _sequences(texts: DataFrame, depth: int, seen: Broadcast) -> DataFrame:
    """How often each context of ``depth`` words precedes each next word, if more than once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text", _TEXT_BYTES):
            key, text = _tokens(chunk.column("text"))
            for i in range(1, depth):
                _, _, key, text = _level(key, text, i)
            context, lower, key, _ = _level(key, text, depth)
            # A sequence repeats only if both of its parts do.
            held = seen.value.may_hold(context) & seen.value.may_hold(lower)
            context, lower, key = context[held], lower[held], key[held]
            _, at, n = np.unique(key, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_pydict({"context": context[at], "lower": lower[at], "n": pa.array(n, pa.int64())})

    counted = texts.mapInArrow(count, "context bigint, lower bigint, n bigint")
    return counted.groupBy("context", "lower").agg(F.sum("n").alias("n")).where("n > 1")


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        key = pair_keys(*(batch.column(x).to_numpy() for x in ("context", "lower")))
        yield pa.RecordBatch.from_arrays([pa.array(key), *batch.columns[2:]], ["key", *batch.schema.names[2:]])


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(_state_keys(batch.column("key").to_numpy())), *batch.columns[1:]], batch.schema.names)


def _grow(texts: DataFrame, shorter: DataFrame, total: int, depth: int, least_gain: float, tree: Scratch) -> tuple[DataFrame, DataFrame]:
    """The next level: sequences (key, n, p) for the level after it, and the values of the states it keeps.

    ``shorter`` holds the sequences of ``depth`` words: how often each occurs, and the
    probability ``p`` of its last word after the others.
    """
    repeated = shorter.where("n > 1")
    seen = texts.sparkSession.sparkContext.broadcast(KeyFilter(repeated, repeated.count()))
    uses = shorter.withColumnRenamed("n", "uses")
    with Scratch(texts.sparkSession) as scratch:
        found = scratch.stored(_sequences(texts, depth, seen), "context-counts")
        lower = scratch.stored(_known(found, "lower", uses, total), "context-words")
        repeated = lower.groupBy("context").agg(F.sum(F.col("n") - 1).alias("kept"), F.count("*").alias("repeated"))
        states = _known(repeated, "context", uses.select("key", "uses", F.col("uses").alias("occurs")), total)
        different = F.col("occurs") - F.col("kept")
        states = scratch.stored(states.select(F.col("context").alias("key"), F.col("occurs").alias("uses"), "occurs", different.alias("different"), "repeated"), "context-states")
        # Every occurrence predicted from the others, against the shorter context's prediction.
        others, different = F.col("occurs") - 1, F.col("different")
        gain = F.col("n") * F.log((F.col("n") - 2) / (others * F.col("p")) + different / others)
        once = different - F.col("repeated")
        lost = F.when(once > 0, once * F.log((different - 1) / others)).otherwise(0.0)
        gains = _known(lower, "context", states, total).groupBy("context").agg(F.sum(gain).alias("gain"))
        tested = gains.withColumnRenamed("context", "key").join(states, "key").where(F.col("gain") + lost > least_gain)
        kept = scratch.stored(tested.select("key", "uses", "occurs", "different"), "kept-states")
        own, freed = (F.col("n") - 1) / F.col("occurs"), different / F.col("occurs")
        joined = _known(lower, "context", kept, total)
        gained = joined.select("context", "lower", "n", (own + freed * F.col("p")).alias("p"), F.log10(1 + own / (freed * F.col("p"))).alias("value"))
        other = lower.join(kept.select(F.col("key").alias("context")), "context", "left_anti").select("context", "lower", "n", "p", F.lit(None).cast("double").alias("value"))
        longer = tree.stored(gained.unionByName(other).mapInArrow(_keyed, "key bigint, n bigint, p double, value double"), "context-sequences")
        freeing = kept.select("key", F.col("occurs").alias("n"), F.log10(freed).alias("value")).mapInArrow(_named, "key bigint, n bigint, value double")
        freeing = tree.stored(freeing, "freed-shares")
    return longer.select("key", "n", "p"), longer.where("value is not null").select("key", "n", "value").unionByName(freeing)


def score_texts(docs: DataFrame, training: DataFrame, id_column: str = "doc_id", text_column: str = "text", depth: int = DEPTH, least_gain: float = LEAST_GAIN) -> DataFrame:
    """Log-probability of every text of ``docs`` under a tree grown from the texts of ``training``.

    Tokens are the words between blanks, with A-Z in lower case, and one end per text.
    Returns one row per row of ``docs``: its id, ``n_tokens``, ``n_known`` (tokens that occur in
    training), ``train_tokens`` (tokens of training), ``base_score`` (log10, by the
    frequency of single tokens with one count added to each) and ``score`` (log10, by the tree).
    Null and empty texts are an end alone.  Without training texts both scores count
    every token as unknown.
    """
    texts = training.select(F.col(text_column).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text", _TEXT_BYTES):
            key, n = np.unique(_tokens(chunk.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_pydict({"key": key, "n": pa.array(n, pa.int64())})

    with Scratch(docs.sparkSession) as tree:
        words = tree.stored(texts.mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")), "word-counts")
        different, total = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        whole = total + different + 1
        level = words.withColumn("p", (F.col("n") + 1) / whole)
        table = words.withColumn("value", F.log10(F.col("n") + 1.0))
        for i in range(1, depth + 1):
            level, values = _grow(texts, level, total, i, least_gain, tree)
            table = table.unionByName(values)
        table = stored(table, "suffix-tree")

    def find(texts: pa.Array) -> Found:
        key, text = _tokens(texts)
        keys, owners = [key], [text]
        for i in range(1, depth + 1):
            context, _, key, text = _level(key, text, i)
            keys += [_state_keys(context), key]
            owners += [text, text]
        return np.concatenate(keys), np.concatenate(owners), np.repeat([0, 1], [len(keys[0]), sum(map(len, keys[1:]))])

    found = key_sums(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), table, find, kinds=2)
    base = F.col("sum_0") - F.col("keys_0") * float(np.log10(whole))
    return found.select(
        F.col("id").alias(id_column),
        F.col("keys_0").alias("n_tokens"),
        F.col("hits_0").alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        base.alias("base_score"),
        (base + F.col("sum_1")).alias("score"),
    )
