"""Exact duplicates by distributed most-significant-digit radix partitioning.

A document's key is the length of its normalised text followed by its bytes.
Documents are split by successive digits of that key until a group is a single
document or its texts have ended; what is left together is equal byte by byte,
so no digest decides.  The first digit is the length with the first bytes; it
sets most documents apart, and only the others' texts are moved.  Later digits
grow wider, so the number of passes grows with the logarithm of the longest text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.byte_words import chunks, fold_ascii, text_buffer
from ledgerloom.llm.tables import likely_in
from ledgerloom.sources.scratch import stored

FIRST_DIGIT = 64
SECOND_DIGIT = 1024
WIDENING = 8
_FOLD = fold_ascii([])


def _keys(docs: DataFrame, id_column: str, text_column: str, whole: bool) -> DataFrame:
    """Each document's length, first digit and digest of its normalised text, and the text if asked."""
    schema = f"id {docs.schema[id_column].dataType.simpleString()}, size bigint, head binary, digest string" + ", body binary" * whole

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            data, offsets = text_buffer(chunk.column("text"))
            folded = _FOLD[data].tobytes()
            bodies = [folded[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            columns = {
                "id": chunk.column("id"),
                "size": pa.array(map(len, bodies), pa.int64()),
                "head": pa.array([x[:FIRST_DIGIT] for x in bodies], pa.binary()),
                "digest": pa.array([hashlib.sha256(x).hexdigest() for x in bodies], pa.string()),
            }
            yield pa.RecordBatch.from_pydict(columns | ({"body": pa.array(bodies, pa.binary())} if whole else {}))

    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(run, schema)


def exact_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group the documents whose texts are equal once A-Z is in lower case.

    Returns one row per input row: its id, ``keep_id`` (the largest id of its group,
    whose row stays), ``group_size`` in rows, ``kept`` and ``text_sha256`` of the
    normalised text.  Null counts as empty text.  Of rows that repeat an id within
    one group, all are marked as kept when it is the largest.
    """
    keys = stored(_keys(docs, id_column, text_column, whole=False), "radix-keys")
    result = ["id", "keep", "rows", "digest"]
    groups = keys.groupBy("size", "head").agg(F.max("id").alias("keep"), F.count("*").alias("rows"))
    ended = (F.col("rows") == 1) | (F.col("size") <= FIRST_DIGIT)
    finished = keys.join(stored(groups.where(ended), "radix-ended"), ["size", "head"]).select(result)
    open_groups = stored(groups.where(~ended).select("size", "head", F.monotonically_increasing_id().alias("group")), "radix-open")
    if open_groups.isEmpty():
        return _named(finished, id_column)
    spot = F.xxhash64("size", "head")
    texts = _keys(docs.where(F.octet_length(text_column) > FIRST_DIGIT), id_column, text_column, whole=True)
    likely = likely_in(texts.withColumn("spot", spot), "spot", open_groups.select(spot.alias("spot")), "spot").drop("spot")
    active = stored(likely.join(open_groups, ["size", "head"]).drop("head"), "radix-texts")
    at, width = FIRST_DIGIT, SECOND_DIGIT
    while not active.isEmpty():
        digits = active.withColumn("digit", F.substring("body", at + 1, width))
        groups = digits.groupBy("group", "size", "digit").agg(F.max("id").alias("keep"), F.count("*").alias("rows"))
        groups = stored(groups.withColumn("next", F.monotonically_increasing_id()), "radix-groups")
        split = digits.join(groups, ["group", "size", "digit"])
        at += width
        ended = (F.col("rows") == 1) | (F.col("size") <= at)
        finished = finished.unionByName(split.where(ended).select(result))
        active = stored(split.where(~ended).select("id", "size", "digest", "body", F.col("next").alias("group")), "radix-texts")
        width *= WIDENING
    return _named(finished, id_column)


def _named(finished: DataFrame, id_column: str) -> DataFrame:
    return finished.select(
        F.col("id").alias(id_column),
        F.col("keep").alias("keep_id"),
        F.col("rows").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
