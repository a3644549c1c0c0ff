"""Document fingerprints by winnowing.

Every run of ``gram`` characters is hashed; of each ``window`` successive hashes the
smallest is kept, the rightmost of equal ones.  Two texts that share a passage of at
least ``gram + window - 1`` characters therefore share a kept hash, and the kept
positions say where.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from socialpulse.llm.corpus import documents
from socialpulse.llm.text_codes import codes, running_hash, span_hashes

#: Together they find every shared passage of 15 characters, so short texts can match too.
GRAM = 8
WINDOW = 8
FIRST_ID = -(1 << 63)

EDITED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
          "edited_fingerprint string, near_edited double, near_next double, positions array<int>")


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes (32 bits) and their positions; a text shorter than ``gram`` is one gram."""
    points = codes(text)
    if len(points) == 0:
        return np.zeros(0, np.uint32), np.zeros(0, np.int32)
    gram = min(gram, len(points))
    starts = np.arange(len(points) - gram + 1)
    hashes = span_hashes(running_hash(points), starts, starts + gram) >> np.uint64(32)
    # A later position makes a smaller key, so equal hashes tie to the right.
    keys = hashes << np.uint64(32) | (np.uint64(0xFFFFFFFF) - starts.astype(np.uint64))
    window, width = min(window, len(keys)), 1
    while width < window:
        step = min(width, window - width)
        keys = np.minimum(keys[:-step], keys[step:])
        width += step
    kept = keys[np.append(True, keys[1:] != keys[:-1])]
    return ((kept >> np.uint64(32)).astype(np.uint32),
            (np.uint64(0xFFFFFFFF) - (kept & np.uint64(0xFFFFFFFF))).astype(np.int32))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Distinct hashes in common, as a share of the larger set; 1 for two empty sets."""
    a, b = np.unique(a), np.unique(b)
    larger = max(len(a), len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / larger if larger else 1.0


def hexed(hashes: np.ndarray) -> str:
    """The fingerprint as text: eight hex digits per kept hash, in text order."""
    return hashes.astype(">u4").tobytes().hex()


def range_starts(docs: DataFrame, ranges: int) -> list[int]:
    """First ids of at most ``ranges`` ranges of about equal row counts, ascending."""
    ids = F.coalesce("doc_id", F.lit(FIRST_ID))
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    first, cuts = docs.agg(F.min(ids), F.percentile_approx(ids, shares, 10000)).first()
    return sorted({first, *cuts}) if first is not None else []


def count_up_to(values: list[int], value: Column) -> Column:
    """How many of the ascending ``values`` are at most ``value``, by bisection."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(values).bit_length()))])
    known = F.lit(values)
    return F.aggregate(steps, F.lit(0), lambda found, step: F.when(
        F.try_element_at(known, found + step) <= value, found + step).otherwise(found))


def with_next_text(docs: DataFrame, ranges: int) -> DataFrame:
    """Documents dealt by ranges of ids and sorted, each range followed by the next one's start.

    ``after`` marks the copies that only serve as the next document of a range's last row.
    """
    starts = range_starts(docs, ranges)
    if not starts:
        return docs.select("doc_id", "text", F.lit(0).alias("part"), F.lit(False).alias("after"))
    ids = F.coalesce("doc_id", F.lit(FIRST_ID))
    part = F.col("own_part")
    places = F.array(F.struct(part.alias("part"), F.lit(False).alias("after")))
    before = F.struct(F.pmod(part - 1, F.lit(len(starts))).alias("part"), F.lit(True).alias("after"))
    heads = F.array_contains(F.lit(starts), ids)
    return (docs.select("doc_id", "text", (count_up_to(starts, ids) - 1).alias("own_part"))
            .select("doc_id", "text",
                    F.inline(F.when(heads, F.concat(places, F.array(before))).otherwise(places)))
            .repartitionByRange(len(starts), "part")
            .sortWithinPartitions("part", "after", F.asc_nulls_first("doc_id"), "text"))


def edited_rows(batches: Iterator[pa.RecordBatch], gram: int, window: int
                ) -> Iterator[pa.RecordBatch]:
    """Fingerprints of each document and of its edited text, reading sorted rows once."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()),
                        ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                        ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()),
                        ("near_next", pa.float64()), ("positions", pa.list_(pa.int32()))])
    held = None
    for batch in batches:
        rows = []
        for doc_id, text, after in zip(*(batch.column(c).to_pylist()
                                         for c in ("doc_id", "text", "after"))):
            text = text or ""
            hashes, positions = winnow(text, gram, window)
            if held and not held[0]:
                _, own_id, own, own_hashes, own_positions = held
                cut = len(own) // 2
                edited = own[:len(own) - cut] + text[:cut]
                edited_hashes = winnow(edited, gram, window)[0]
                rows.append((own_id, len(own), hashlib.sha256(edited.encode()).hexdigest(),
                             hexed(own_hashes), hexed(edited_hashes),
                             likeness(own_hashes, edited_hashes), likeness(own_hashes, hashes),
                             own_positions))
            held = after, doc_id, text, hashes, positions
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)],
                                  schema=schema)


def edit_fingerprints(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Each document's fingerprint beside those of its edited text and of the next document.

    The edited text is the document with its last half replaced by the start of the
    next one in order of ``doc_id`` (rows without an id first, equal ids by text; the
    first follows the last).  A null text counts as empty; an empty text has an empty
    fingerprint.  Only ``doc_id`` and ``text`` are read; an empty table gives no rows.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return with_next_text(docs, ranges).mapInArrow(
        lambda batches: edited_rows(batches, gram, window), EDITED)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how well they hold when half the text changes."""
    return edit_fingerprints(documents(spark, data_dir))
