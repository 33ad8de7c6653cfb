"""Remove passages that an earlier document already has, by seed and extend.

Every window of ``length`` words holds seeds of ``SEED_WORDS`` words; the one
with the lowest hash is its anchor, so equal windows share their anchor, and
neighbouring windows mostly do as well. Documents are joined on these anchors.
From an anchor that several documents have, the match is extended both ways:
each window around it that a document with a smaller id also has is a repeat.
Repeats that touch merge into maximal ones, which are cut from the text.

Work is spread by anchor and shipped as packed arrays. Windows that recur
within a task are settled there, and only their earliest document is shipped,
so a passage that a third of all documents share does not gather in one place.
Anchors that very many documents use in different passages, such as common
phrases, are counted first; the windows around them are spread one by one.

Words are runs of characters other than ASCII blanks, and the text between
those that stay is left as it was. A null text has no words. Rows with equal
ids do not make each other repeats. Rows without an id come after all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerscope.llm.texts import split_words, text_bytes, text_slices, word_runs

SEED_WORDS = 5
BUCKET_BYTES = 8 << 20
# An anchor is common from this many uses on, or from one use for so many bytes of text if that is more.
COMMON_USES, COMMON_BYTES = 100_000, 32 << 20
RUN_WINDOWS = 128
NO_ID = 1 << 62
PACKED = {"refs": np.int64, "seeds": np.uint32, "places": np.uint32, "lengths": np.uint8, "windows": np.uint64, "known": np.int64}
SPANS_TYPE = "array<struct<start:long,length:long>>"
SPANS_ARROW = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))


def lowest_within(values: np.ndarray, width: int) -> np.ndarray:
    """Lowest of ``width`` values from each position on."""
    out, done = values, 1
    while done < width:
        step = min(done, width - done)
        out = np.minimum(out[:len(out) - step], out[step:]) if len(out) > step else out[:0]
        done += step
    return out


def _in_earlier(keys: np.ndarray, refs: np.ndarray) -> np.ndarray:
    """Which entries have a key that also comes with a smaller ref."""
    order = np.argsort(keys)
    first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]) != 0)
    lowest = np.minimum.reduceat(refs[order], first) if len(first) else refs[:0]
    out = np.empty(len(keys), bool)
    out[order] = refs[order] > np.repeat(lowest, np.diff(np.append(first, len(keys))))
    return out


def _repeated_runs(refs: np.ndarray, places: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Repeated windows as runs of consecutive ones: ref, first place, number of windows, hash of the first."""
    first = np.flatnonzero((np.diff(refs, prepend=-1) != 0) | (np.diff(places, prepend=-2) != 1))
    sizes = np.diff(np.append(first, len(refs)))
    return np.stack([refs[first], places[first], sizes, windows[first].view(np.int64)], axis=1)


def _anchored(column: pa.Array, refs: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Every window of some texts: anchor, hash, ref, place in its text, and whether an earlier text here has it."""
    words = split_words(column)
    windows, whole = word_runs(words, length)
    seeds, _ = word_runs(words, SEED_WORDS)
    at = np.flatnonzero(whole)
    anchors, windows = lowest_within(seeds, length - SEED_WORDS + 1)[at], windows[at]
    text = words.text[at]
    return anchors, windows, refs[text], at - words.first[text], _in_earlier(windows, refs[text])


def _frequent(batch: pa.RecordBatch, length: int, least: float) -> pa.RecordBatch:
    """Anchors used ``least`` times or more in a slice, not counting windows settled there."""
    anchors, _, _, _, settled = _anchored(batch.column("text"), batch.column("ref").to_numpy(), length)
    anchors, uses = np.unique(anchors[~settled], return_counts=True)
    often = uses >= least
    return pa.RecordBatch.from_arrays([pa.array(anchors[often].view(np.int64)), pa.array(uses[often])], ["anchor", "uses"])


def common_anchors(texts: DataFrame, length: int, size: int) -> np.ndarray:
    """Anchors of more windows than one task should get, in ascending order.

    Slices report the anchors that take more than half their share of the
    limit there. What they leave out adds up to less than half the limit, so
    half of it is asked of the sum. As the limit grows with the text, there
    are never more than a few million such anchors.
    """
    limit = max(COMMON_USES, size // COMMON_BYTES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            share = len(text_bytes(batch.column("text"))[0]) / max(1, size)
            yield _frequent(batch, length, share * limit / 2)

    uses = texts.mapInArrow(count, "anchor long, uses long").groupBy("anchor").agg(F.sum("uses").alias("uses"))
    found = uses.where(F.col("uses") >= limit / 2).select("anchor").toArrow()
    return np.sort(found.column("anchor").to_numpy().view(np.uint64))


def _ship(batch: pa.RecordBatch, length: int, buckets: int, common: np.ndarray) -> pa.RecordBatch:
    """Anchors of a slice with the windows around them, packed by bucket."""
    anchors, windows, refs, places, settled = _anchored(batch.column("text"), batch.column("ref").to_numpy(), length)
    known = _repeated_runs(refs[settled], places[settled], windows[settled])
    anchors, windows, refs, places = (x[~settled] for x in (anchors, windows, refs, places))
    if len(common):
        spread = common[np.minimum(np.searchsorted(common, anchors), len(common) - 1)] == anchors
        anchors = np.where(spread, windows, anchors)
    parted = (np.diff(places, prepend=-2) != 1) | (np.diff(refs, prepend=-1) != 0) | (places % RUN_WINDOWS == 0)
    first = np.flatnonzero(parted | (np.diff(anchors, prepend=~anchors[:1]) != 0))
    sizes = np.diff(np.append(first, len(anchors)))
    bucket = ((anchors[first] >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    first, sizes, bucket = first[order], sizes[order], bucket[order]
    ends = np.cumsum(sizes)
    windows = windows[np.repeat(first - (ends - sizes), sizes) + np.arange(sizes.sum())]
    filled = np.flatnonzero(np.diff(bucket, prepend=-1))
    cuts = np.append(filled, len(bucket))
    bounds = np.concatenate([[0], ends])[cuts]
    packed = [x.astype(kind) for x, kind in zip((refs[first], anchors[first], places[first], sizes), PACKED.values())]
    columns = [[x[a:b].tobytes() for a, b in pairwise(cuts)] for x in packed]
    columns.append([windows[a:b].tobytes() for a, b in pairwise(bounds)])
    columns.append([x.tobytes() for x in np.array_split(known, len(filled))] if len(filled) else [])
    return pa.RecordBatch.from_arrays([pa.array(bucket[filled]), *(pa.array(x, pa.binary()) for x in columns)], ["bucket", *PACKED])


def _extend(rows: pa.Table) -> pa.Table:
    """Runs of repeated windows around all anchors of one bucket: ``(ref, place, windows, first_window)``."""
    refs, seeds, places, sizes, windows, known = (np.frombuffer(b"".join(rows.column(name).to_pylist()), kind) for name, kind in PACKED.items())
    order = np.argsort(seeds)
    first = np.flatnonzero(np.diff(seeds[order].astype(np.int64), prepend=-1))
    shared = np.zeros(len(seeds), bool)
    if len(first):
        several = np.minimum.reduceat(refs[order], first) != np.maximum.reduceat(refs[order], first)
        shared[order] = np.repeat(several, np.diff(np.append(first, len(seeds))))
    windows, sizes = windows[np.repeat(shared, sizes)], sizes[shared].astype(np.int64)
    run = np.repeat(np.flatnonzero(shared), sizes)
    within = np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    again = _in_earlier(windows, refs[run])
    run, within = run[again], within[again]
    found = np.concatenate([_repeated_runs(refs[run], places[run] + within, windows[again]), known.reshape(-1, 4)])
    return pa.table([pa.array(x) for x in found.T.copy()], ["ref", "place", "windows", "first_window"])


def _cut(batch: pa.RecordBatch, length: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Number of words, spans of repeated words, and text without them, of every row."""
    words = split_words(batch.column("text"))
    hashes, _ = word_runs(words, length)
    runs = batch.column("_runs")
    row = np.repeat(np.arange(batch.num_rows), np.diff(runs.offsets.to_numpy()))
    places, sizes, windows = (x.to_numpy() for x in runs.flatten().flatten())
    at = words.first[row] + places
    # Rows may share an id, so a run counts only where the text agrees.
    true = at < words.first[row + 1] - length + 1
    true[true] = hashes[at[true]] == windows[true].view(np.uint64)
    at, row, stop = at[true], row[true], (at + sizes + length - 1)[true]
    covered = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(covered, at, 1)
    np.add.at(covered, stop, -1)
    gone = np.cumsum(covered)[:-1] > 0
    fresh = np.diff(words.text, prepend=-1) != 0
    opens = np.flatnonzero(gone & (fresh | ~np.concatenate([[False], gone[:-1]])))
    ended = np.flatnonzero(gone & np.concatenate([fresh[1:] | ~gone[1:], [True]])) + 1 if len(gone) else opens
    data, offsets = text_bytes(batch.column("text"))
    text = words.text[opens]
    after = np.where(ended < words.first[text + 1], np.append(words.starts, 0)[ended], offsets[text + 1])
    keep = np.zeros(len(data) + 1, np.int32)
    np.add.at(keep, words.starts[opens], 1)
    np.add.at(keep, after, -1)
    keep = np.cumsum(keep)[:-1] == 0
    new = np.concatenate([[0], np.cumsum(keep)])[offsets]
    kept = pa.LargeStringArray.from_buffers(batch.num_rows, pa.py_buffer(new.astype(np.int64)), pa.py_buffer(data[keep]))
    spans = pa.StructArray.from_arrays([pa.array(opens - words.first[text]), pa.array(ended - opens)], ["start", "length"])
    bounds = pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)), pa.int32())
    return pa.array(np.diff(words.first)), pa.ListArray.from_arrays(bounds, spans), kept.cast(pa.string())


def cut_repeats(docs: DataFrame, length: int = 13) -> DataFrame:
    """``docs`` with a column ``repeats`` (one of that name is replaced).

    It holds the number of words, the spans of words that were repeats, and
    ``kept``, the text without them (empty if the text is null).
    """
    if length < SEED_WORDS:
        raise ValueError(f"length must be {SEED_WORDS} words or more")
    spark = docs.sparkSession
    own = F.coalesce(F.col("doc_id").cast("long"), F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(NO_ID)))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(-(-size // BUCKET_BYTES), int(spark.conf.get("spark.sql.shuffle.partitions")))

    texts = docs.select(own.alias("ref"), "text")
    common = spark.sparkContext.broadcast(common_anchors(texts, length, size))

    def ship(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield _ship(batch, length, buckets, common.value)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            counts, spans, kept = _cut(batch, length)
            repeats = pa.StructArray.from_arrays([counts, spans, kept], ["n_words", "spans", "kept"])
            place = batch.schema.get_field_index("repeats")
            yield batch.set_column(place, "repeats", repeats).drop_columns(["_ref", "_runs"])

    packed = texts.mapInArrow(ship, "bucket long, " + ", ".join(f"{x} binary" for x in PACKED))
    found = packed.groupBy("bucket").applyInArrow(_extend, "ref long, place long, windows long, first_window long")
    runs = found.groupBy(F.col("ref").alias("_ref")).agg(F.collect_list(F.struct("place", "windows", "first_window")).alias("_runs"))
    named = docs.withColumn("repeats", F.lit(None).cast(f"struct<n_words:long,spans:{SPANS_TYPE},kept:string>"))
    joined = named.withColumn("_ref", own).join(runs, "_ref", "left")
    return joined.withColumn("_runs", F.coalesce("_runs", F.array().cast("array<struct<place:long,windows:long,first_window:long>>"))).mapInArrow(cut, named.schema)


def without_repeats(docs: DataFrame, length: int = 13) -> DataFrame:
    """Documents with repeated passages cut from their texts; those of which nothing is left go."""
    cut = cut_repeats(docs, length)
    changed = F.size("repeats.spans") > 0
    text = F.when(changed, F.col("repeats.kept")).otherwise(F.col("text"))
    return cut.where(~changed | (F.trim("repeats.kept") != "")).withColumn("text", text).select(*docs.columns)
