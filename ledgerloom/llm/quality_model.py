"""Text quality by the perplexity of an interpolated modified Kneser-Ney model.

The model counts word pairs of trusted text.  A pair's probability is its discounted
share of its first word's pairs, plus what the discounts free times the share of
different words that the second word follows.  Every trusted word has its own counts,
however rare.

A text's log-probability is then a sum over its pairs: what the first word's discounts
free, how often the second word follows others, and what a seen pair gains over an
unseen one.  These figures form one table, which grows with the trusted text and is
joined in shards.

Documents are kept up to a quantile, per language, of the perplexity of trusted texts
that the model was not trained on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.byte_words import BLANK_SEPARATED, Words, chunks, text_buffer
from ledgerloom.llm.key_sums import Found, key_sums, pair_keys
from ledgerloom.llm.tables import likely_in
from ledgerloom.sources.scratch import Scratch, stored

#: Frequent words go by a small number, others by their hash, so that their pairs take less room; all tasks know their figures.
VOCABULARY = 1 << 18
#: Trusted texts above this quantile of perplexity would be dropped.
KEPT_QUANTILE = 0.99
#: Stands for the other word where a figure belongs to a single word.
_ANY = np.int64(-1)


def _pairs(texts: pa.Array, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and second word of each text's word pairs, and the text of each."""
    words = Words(*text_buffer(texts), BLANK_SEPARATED)
    found = words.hashes().view(np.int64)
    if len(hashes):
        at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
        found = np.where(hashes[at] == found, at, found)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    inside = text[1:] == text[:-1]
    return found[:-1][inside], found[1:][inside], text[1:][inside]


def _counted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, "text"):
        word, count = np.unique(Words(*text_buffer(chunk.column("text")), BLANK_SEPARATED).hashes().view(np.int64), return_counts=True)
        yield pa.RecordBatch.from_pydict({"word": word, "n": pa.array(count, pa.int64())})


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        key = pair_keys(*(batch.column(x).to_numpy() for x in ("first", "second")))
        yield pa.RecordBatch.from_pydict({"key": key, "n": batch.column("n"), "value": batch.column("value")})


def _with_figures(pairs: DataFrame, column: str, figures: DataFrame) -> DataFrame:
    """Join each pair with what is known of one of its words; pairs of frequent words do not move."""
    named = figures.withColumnRenamed("word", column)
    frequent = F.col(column).between(0, VOCABULARY - 1)
    near = pairs.where(frequent).join(F.broadcast(named.where(frequent)), column)
    return near.unionByName(pairs.where(~frequent).join(named.where(~frequent), column))


def _discounts(counts: DataFrame) -> np.ndarray:
    """How much pairs seen once, twice and more often give up."""
    seen = dict(counts.where("n <= 4").groupBy("n").count().collect())
    n1, n2, n3, n4 = (seen.get(i, 0) + 1 for i in range(1, 5))
    y = n1 / (n1 + 2 * n2)
    return np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.05, [0.95, 1.9, 2.9])


def perplexities(docs: DataFrame, trusted: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Perplexity of every document under a model of the ``trusted`` texts.

    Returns one row per row of ``docs``, whatever its id: the id, ``pairs`` (adjacent word
    pairs) and ``perplexity``, null for texts of fewer than two words.  Words lie between
    blanks, with A-Z in lower case.  Without trusted texts all pairs are equally unlikely.
    """
    texts = trusted.select(F.col(text_column).alias("text"))
    words = texts.mapInArrow(_counted_words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    frequent = words.orderBy(F.desc("n"), "word").limit(VOCABULARY).select("word").toArrow()
    sent = docs.sparkSession.sparkContext.broadcast(np.sort(frequent.column("word").to_numpy()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            first, second, _ = _pairs(chunk.column("text"), sent.value)
            _, at, n = np.unique(pair_keys(first, second), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_pydict({"first": first[at], "second": second[at], "n": pa.array(n, pa.int64())})

    with Scratch(docs.sparkSession) as scratch:
        counted = texts.mapInArrow(count, "first bigint, second bigint, n bigint")
        counts = scratch.stored(counted.groupBy("first", "second").agg(F.sum("n").alias("n")), "pair-counts")
        discounts = _discounts(counts)
        d = F.when(F.col("n") == 1, discounts[0]).when(F.col("n") == 2, discounts[1]).otherwise(discounts[2])
        firsts = counts.groupBy(F.col("first").alias("word")).agg(F.sum("n").alias("total"), (F.sum(d) / F.sum("n")).alias("freed"))
        firsts = scratch.stored(firsts, "first-words")
        seconds = counts.groupBy(F.col("second").alias("word")).agg(F.sum("n").alias("uses"), (F.count("*") + 0.5).alias("follows"))
        seconds = scratch.stored(seconds, "second-words")
        # Words that follow no trusted word share half a count.
        whole = (seconds.agg(F.sum("follows")).first()[0] or 0) + 0.5
        seconds = seconds.withColumn("follows", F.col("follows") / whole)
        unknown = float(np.log(0.5 / whole))
        # What a seen pair's log-probability is above that of an unseen one, and a known word's above that of an unknown one.
        gain = F.log1p((F.col("n") - d) / F.col("total") / (F.col("freed") * F.col("follows")))
        seen = _with_figures(_with_figures(counts, "first", firsts), "second", seconds.drop("uses"))
        other = F.lit(int(_ANY)).cast("bigint")
        before = firsts.select(F.col("word").alias("first"), other.alias("second"), F.col("total").alias("n"), F.log("freed").alias("value"))
        after = seconds.select(other.alias("first"), F.col("word").alias("second"), F.col("uses").alias("n"), (F.log("follows") - unknown).alias("value"))
        figures = seen.select("first", "second", "n", gain.alias("value")).unionByName(before).unionByName(after)
        figures = figures.withColumn("value", F.col("value").cast("float"))
        table = stored(figures.mapInArrow(_keyed, "key bigint, n bigint, value float"), "pair-figures")

    def find(texts: pa.Array) -> Found:
        first, second, text = _pairs(texts, sent.value)
        other = np.full(len(first), _ANY)
        keys = np.concatenate([pair_keys(first, second), pair_keys(first, other), pair_keys(other, second)])
        return keys, np.tile(text, 3), np.repeat([0, 1], [len(text), 2 * len(text)])

    found = key_sums(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), table, find, kinds=2)
    score = (F.col("sum_0") + F.col("sum_1")) / F.col("keys_0") + unknown
    return found.select(F.col("id").alias(id_column), F.col("keys_0").alias("pairs"), F.when(F.col("keys_0") > 0, F.exp(-score)).alias("perplexity"))


def keep_fluent(docs: DataFrame, trusted: DataFrame, calibration: Column, quantile: float = KEPT_QUANTILE) -> DataFrame:
    """Judge documents (doc_id, text, lang) by a model of the trusted ones.

    The documents whose doc_id is in ``trusted`` train the model, except those that
    ``calibration`` marks: their perplexities give each language's limit.  Returns one row
    per document row, those with a null or repeated id included: doc_id, ``lang``,
    ``perplexity``, ``limit`` and ``kept``.  Texts of fewer than two words are not kept; in a
    language without calibration texts the limit is that of all languages.
    """
    ids = stored(trusted.select("doc_id").distinct().withColumn("calibrates", calibration), "trusted")
    training = ids.where("not calibrates").select("doc_id")
    texts = likely_in(docs.select("doc_id", "text"), "doc_id", training, "doc_id").join(training, "doc_id", "left_semi")
    scored = stored(perplexities(docs.select(F.struct("doc_id", "lang").alias("document"), "text"), texts, "document"), "perplexities")
    judged = scored.select("document.*", "perplexity").join(ids, "doc_id", "left")
    measured = judged.where("calibrates")
    by_language = measured.groupBy("lang").agg(F.percentile_approx("perplexity", quantile, 1000).alias("own"))
    overall = measured.agg(F.percentile_approx("perplexity", quantile, 1000)).first()[0]
    limit = F.coalesce("own", F.lit(overall).cast("double"))
    joined = judged.join(by_language.withColumnRenamed("lang", "_lang"), F.col("lang").eqNullSafe(F.col("_lang")), "left")
    return joined.select("doc_id", "lang", "perplexity", limit.alias("limit"), F.coalesce(F.col("perplexity") <= limit, F.lit(False)).alias("kept"))
