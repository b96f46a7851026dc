"""Group the spelling variants of a corpus's words by single edits.

Words that differ by one inserted, deleted or replaced character agree before and
after it: their common prefix and suffix together reach the longer length minus
one, so one of the two covers half of the word.  Words are therefore tiled by
equal first halves and by equal last halves, and inside a tile all words are compared at
once as padded matrices of code points.  Large tiles are cut into blocks, and every
pair of blocks is a task of its own.

A rare word takes the form of its most frequent neighbour; forms are followed to
the root of each family.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.byte_words import chunks
from ledgerloom.sources.scratch import stored

#: Runs of a-z and of the letters from U+00C0 to U+00FF, in UTF-8 after lower-casing A-Z.
LETTER_RUN = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
LEAST_LENGTH = 6
LEAST_COUNT = 5
#: How many times more frequent a form is than its variant.
FORM_RATIO = 5
#: Words of one tile that are compared with one another in one task.
BLOCK_WORDS = 4096
#: Words that small tiles of one task hold together.
TASK_WORDS = 100_000
#: Word pairs that are in memory at once.
_PAIRS = 1 << 20
#: Distinct words that a task counts before it passes them on.
_COUNTED = 100_000


def word_counts(docs: DataFrame, text_column: str = "text", least_length: int = LEAST_LENGTH) -> DataFrame:
    """How often each word of at least ``least_length`` characters occurs: (word, n).

    Words are runs of Latin letters with A-Z in lower case; null texts have none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def batch() -> pa.RecordBatch:
            words = [(word.decode(), n) for word, n in found.items()]
            long = [(word, n) for word, n in words if len(word) >= least_length]
            found.clear()
            return pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in long], pa.string()), "n": pa.array([n for _, n in long], pa.int64())})

        for chunk in chunks(batches, "text"):
            for text in chunk.column("text").cast(pa.binary()).to_pylist():
                found.update(LETTER_RUN.findall((text or b"").lower()))
            if len(found) > _COUNTED:
                yield batch()
        yield batch()

    source = docs.select(F.col(text_column).alias("text"))
    return source.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _common(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Length of the common beginning of every row on the left with every row on the right."""
    same = np.ones((len(left), len(right)), bool)
    length = np.zeros(same.shape, np.int32)
    for a, b in zip(left.T, right.T, strict=True):
        same &= a[:, None] == b[None, :]
        if not same.any():
            break
        length += same
    return length


def _codes(words: list[str], width: int) -> np.ndarray:
    """Code points of each word in a row of ``width`` places."""
    codes = np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)
    return codes.astype(np.uint8) if codes.max(initial=0) < 256 else codes


def single_edits(left: list[str], right: list[str], length: int, by_end: bool) -> np.ndarray:
    """Which words of two blocks of one tile are one edit apart and ``length`` long at most.

    Pairs that agree in both halves are told in the tile of their beginnings only.
    """
    begins = _common(_codes(left, length), _codes(right, length))
    ends = _common(_codes([x[::-1] for x in left], length), _codes([x[::-1] for x in right], length))
    near = begins + ends >= length - 1
    sizes = [np.array([len(x) for x in words]) for words in (left, right)]
    near &= np.maximum(sizes[0][:, None], sizes[1][None, :]) == length
    # Only a word and itself agree in all places, padding included.
    near &= begins < length
    return near & (begins < length // 2) if by_end else near


def _tile_neighbours(words: list[str], n: np.ndarray, block: np.ndarray, length: int, by_end: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words with neighbours in a tile, how many, and the first of them; words come most frequent first."""
    first = np.flatnonzero(block == block.min())
    other = np.flatnonzero(block == block.max())
    step = max(1, _PAIRS // len(other))
    right = [words[i] for i in other]
    for asked, held, whole in ((first, other, right), (other, first, [words[i] for i in first])):
        for start in range(0, len(asked), step):
            part = asked[start : start + step]
            near = single_edits([words[i] for i in part], whole, length, by_end)
            many = near.sum(1)
            hit = many > 0
            yield part[hit], many[hit], held[near.argmax(1)[hit]]
        if block.min() == block.max():
            break


def neighbours(words: DataFrame) -> DataFrame:
    """Words one edit apart from others: (word, ``n_near``, ``near``), near being (form_n, form) of the most frequent.

    ``words`` holds distinct words with their counts (word, n).  Of equally frequent
    neighbours the first in code-point order is taken.
    """
    size = F.char_length("word")
    length = F.explode(F.array(size, size + 1))
    tiles = words.withColumn("length", length).withColumn("by_end", F.explode(F.array(F.lit(False), F.lit(True))))
    half = (F.col("length") / 2).cast("int")
    tiles = tiles.withColumn("half", F.when(F.col("by_end"), F.expr("right(word, cast(length / 2 as int))")).otherwise(F.col("word").substr(F.lit(1), half)))
    tile = ["length", "by_end", "half"]
    sizes = stored(tiles.groupBy(tile).agg(F.count("*").alias("words")).where("words > 1"), "spelling-tiles")
    tasks = max(1, round((sizes.agg(F.sum("words")).first()[0] or 0) / TASK_WORDS))
    blocks = F.ceil(F.col("words") / BLOCK_WORDS)
    dealt = tiles.join(sizes, tile).withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    large = F.col("blocks") > 1
    dealt = dealt.select(
        *tile,
        "word",
        "n",
        "block",
        F.when(large, F.xxhash64(*tile)).otherwise(F.pmod(F.xxhash64(*tile), F.lit(tasks))).alias("task"),
        F.when(large, F.least("block", "other")).otherwise(F.lit(-1)).alias("i"),
        F.when(large, F.greatest("block", "other")).otherwise(F.lit(-1)).alias("j"),
    )

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by([*((x, "ascending") for x in tile), ("n", "descending"), ("word", "ascending")]).combine_chunks()
        names, halves = group.column("word").to_pylist(), group.column("half").to_pylist()
        n, block, lengths, by_end = (group.column(x).to_numpy() for x in ("n", "block", "length", "by_end"))
        fresh = np.array([a != b for a, b in zip(halves, halves[1:], strict=False)], bool) | (np.diff(lengths) != 0) | (by_end[1:] != by_end[:-1])
        bounds = [0, *(np.flatnonzero(fresh) + 1).tolist(), len(names)]
        found = [
            tuple(x + a for x in (at, best)) + (many,)
            for a, b in zip(bounds, bounds[1:], strict=False)
            for at, many, best in _tile_neighbours(names[a:b], n[a:b], block[a:b], int(lengths[a]), bool(by_end[a]))
        ]
        at, best, many = (np.concatenate([np.zeros(0, np.int64), *part]) for part in (zip(*found, strict=True) if found else ((), (), ())))
        word = group.column("word")
        return pa.table({"word": word.take(pa.array(at)), "n_near": pa.array(many, pa.int64()), "form_n": pa.array(n[best], pa.int64()), "form": word.take(pa.array(best))})

    compared = dealt.groupBy("task", "i", "j").applyInArrow(compare, "word string, n_near bigint, form_n bigint, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form", "form_n"))
    return compared.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("near"))


def roots(forms: DataFrame) -> DataFrame:
    """The last word of each chain of forms: (word, root).

    ``forms`` holds (word, form), each word once and without circles.  Every round
    doubles the steps that are followed, and is stored.
    """
    found = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = stored(found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if found.where("moved").isEmpty():
            return found.drop("moved")
        found = found.drop("moved")


def spelling_variants(
    docs: DataFrame,
    text_column: str = "text",
    least_length: int = LEAST_LENGTH,
    least_count: int = LEAST_COUNT,
    ratio: int = FORM_RATIO,
) -> DataFrame:
    """The frequent words of a corpus with the word that each is a variant of.

    Returns one row per word of at least ``least_length`` characters that occurs
    ``least_count`` times or more: ``word``, ``form`` (its most frequent neighbour by a
    single edit, if that is at least ``ratio`` times as frequent, else null), ``root``
    (where following forms ends; the word itself without a form), ``n``, ``n_near``
    (its neighbours) and ``form_n``.  Rows of ``docs`` count as often as they stand
    there; null and empty texts have no words; other columns do not matter.
    """
    words = stored(word_counts(docs, text_column, least_length).where(F.col("n") >= least_count), "spelling-words")
    joined = words.join(neighbours(words), "word", "left")
    far = F.col("near.form_n") >= ratio * F.col("n")
    judged = stored(
        joined.select("word", F.when(far, F.col("near.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"), F.when(far, F.col("near.form_n")).alias("form_n")),
        "spelling-forms",
    )
    ends = roots(judged.where("form is not null").select("word", "form"))
    return judged.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
