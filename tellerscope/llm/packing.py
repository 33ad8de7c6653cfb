"""Pack tokenised documents into as few fixed-length training sequences as possible.

Every document becomes token ids, closed by an end id; only documents longer
than a sequence are cut. The pieces are dealt evenly over partitions, and each
partition is packed by best-fit decreasing. Dual feasible functions give a
lower bound on the sequences any packing of a partition needs. A partition
that meets its bound is certified and stays. The others hand the pieces of
their unfilled sequences over; those are mixed, dealt anew over fewer
partitions and packed again, for as long as that saves sequences. Once it does
not, and the bound for all pieces together is not met, certified partitions
hand their unfilled sequences over as well. Only lengths take part in this; the
token ids wait in the session's scratch folder and join their final places once.

Rows: a null text is an empty document (the end id alone), repeated rows and
repeated ids are documents of their own, extra columns are ignored, and an
empty table gives an empty result. A partition holds a fixed number of pieces,
whatever the corpus size.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tellerscope.llm.texts import NOT_LETTERS, Words, split_words, text_slices
from tellerscope.session import ensure_checkpoint_dir, scratch_root

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED_SCHEMA = PIECE_SCHEMA + ", part long, bin long, offset long, filled long, bins long, bound long"
WORDS_KEPT = 1_000_000
WORDS_AT_ONCE = 10_000
WORDS_JOINED = 20


class WordIds:
    """Token ids of words, remembered from batch to batch.

    The tokenizer drops white space and never joins characters across it, nor
    a full stop or comma with the letter before, so a text's ids are the ids of
    those parts in order. Once many words are known, those that the latest batch
    did not use are forgotten.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.keys, self.sizes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint32)
        vocabulary, suffix = self.tokenizer.get_vocab(), getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.last = np.zeros(max(vocabulary.values(), default=0) + 1, bool)  # ids that end a word
        self.last[[k for word, k in vocabulary.items() if suffix and word.endswith(suffix)]] = True

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of every text."""
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found))

    def _new(self, words: Words, where: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words at ``where`` in an order of its own, their ids in one array, and the number of ids of every word.

        Words of letters are encoded several at a time, which takes half as long, and
        told apart by the ids that end a word. Letters always give ids, so each word
        has one such id if there are as many as words; else they are encoded singly.
        """
        begin, size = words.starts[where], words.ends[where] - words.starts[where]
        other = np.logical_or.reduceat(NOT_LETTERS[words.data[_spread(begin, size)]], np.cumsum(size) - size) | (not self.last.any())
        joined, begin, size = where[~other], begin[~other], size[~other] + 1
        bounds, ends = np.append(np.arange(0, len(joined), WORDS_JOINED), len(joined)), np.cumsum(size)
        data = words.data[np.minimum(_spread(begin, size), len(words.data) - 1)]
        data[ends - 1] = ord(" ")
        cuts = np.append(0, ends)[bounds].tolist()
        texts = [data[a:b].tobytes().decode() for a, b in zip(cuts[:-1], cuts[1:])]
        ids, sizes = self._ids([x if x.replace(" ", "").isalpha() else "" for x in texts])
        counts, text = np.diff(bounds), np.repeat(np.arange(len(texts)), sizes)
        apart = np.bincount(text[self.last[ids]], minlength=len(texts)) == counts
        ids, told = ids[apart[text]], np.repeat(apart, counts)
        single = np.concatenate([where[other], joined[~told]])
        more, more_sizes = self._ids([words.word(k) for k in single])
        sizes = np.diff(np.flatnonzero(self.last[ids]), prepend=-1)
        return np.concatenate([joined[told], single]), np.concatenate([ids, more]), np.concatenate([sizes, more_sizes])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of every text."""
        words = split_words(column, stops=b".,")
        unique, where, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        new = where[~np.isin(unique, self.keys, assume_unique=True)]
        found = [self._new(words, new[begin:begin + WORDS_AT_ONCE]) for begin in range(0, len(new), WORDS_AT_ONCE)]
        keys = np.concatenate([self.keys, *(words.hashes[x] for x, _, _ in found)])
        sizes = np.concatenate([self.sizes, *(x for _, _, x in found)])
        flat, starts = np.concatenate([self.ids, *(x for _, x, _ in found)]), np.cumsum(sizes) - sizes
        order = np.argsort(keys, kind="stable")
        own = order[np.searchsorted(keys[order], unique)]
        known = own if len(keys) > WORDS_KEPT else order
        self.keys, self.sizes = keys[known], sizes[known]
        self.ids = flat[_spread(starts[known], sizes[known])]
        counts = sizes[own][inverse]
        return flat[_spread(starts[own][inverse], counts)], np.diff(np.concatenate([[0], np.cumsum(counts)])[words.first])


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of runs given by their starts and sizes."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, sequence_length: int = 4096, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """Token pieces of every document; with ``with_ids`` also the ids themselves, as ``id_type`` says.

    ``start`` counts the ids of the document before the piece.
    """
    text = Path(tokenizer_file).read_text()
    definition, kind = docs.sparkSession.sparkContext.broadcast(text), id_type(text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        encoder = WordIds(definition.value)
        for batch in text_slices(batches):
            ids, counts = encoder.encode(batch.column("text"))
            ids, counts = np.insert(ids, np.cumsum(counts), end_id).astype("<u4"), counts + 1
            pieces = -(-counts // sequence_length)
            row = np.repeat(np.arange(len(counts)), pieces)
            piece = np.arange(len(row)) - (np.cumsum(pieces) - pieces)[row]
            start = piece * sequence_length
            length = np.minimum(counts[row] - start, sequence_length)
            ends = np.cumsum(length)
            sums = [zlib.crc32(ids[begin:end]) for begin, end in zip((ends - length).tolist(), ends.tolist())]
            columns = [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(sums, pa.int64())]
            if with_ids:
                bounds = np.concatenate([[0], ends * kind.itemsize]).astype(np.int32)
                columns.append(pa.BinaryArray.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(bounds), pa.py_buffer(ids.astype(kind))]))
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = PIECE_SCHEMA + (", ids binary" if with_ids else "")
    names = [x.split()[0] for x in schema.split(", ")]
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, schema)


def id_type(definition: str) -> np.dtype:
    """Type of packed token ids: two bytes each if the vocabulary allows."""
    return np.dtype("<u2" if Tokenizer.from_str(definition).get_vocab_size() <= 1 << 16 else "<u4")


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of every length: longest first, each into the fullest bin that still takes it."""
    bins, rooms, free, used = np.empty(len(lengths), np.int64), [[] for _ in range(capacity + 1)], 0, 0
    for k in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[k])
        fitting = free >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = rooms[room].pop()
            if not rooms[room]:
                free &= ~(1 << room)
        else:
            room, chosen, used = capacity, used, used + 1
        bins[k] = chosen
        if room > size:
            rooms[room - size].append(chosen)
            free |= 1 << (room - size)
    return bins


def fewest_bins(lengths: np.ndarray, capacity: int, times: np.ndarray | None = None) -> int:
    """A number of bins that no packing can go below, the best of two families of dual feasible functions.

    ``times`` says how often each length occurs (once if not given).

    One rounds lengths over ``capacity - k`` up to a whole bin and those under
    ``k`` down to nothing; the other rounds down to parts of a bin.
    """
    counts = np.zeros(capacity + 1, np.int64)
    np.add.at(counts, lengths, 1 if times is None else times)
    size = np.arange(capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * size)
    small = np.arange(1, capacity // 2 + 1)
    rounded = capacity * (number[-1] - number[capacity - small]) + total[capacity - small] - total[small - 1]
    best = max(-(-int(total[-1]) // capacity), -(-int(rounded.max(initial=0)) // capacity))
    for parts in range(1, 25):
        value = np.where((parts + 1) * size % capacity == 0, parts * size, capacity * ((parts + 1) * size // capacity))
        best = max(best, -(-int((counts * value).sum()) // (parts * capacity)))
    return best


def _pack_parts(pieces: DataFrame, capacity: int, parts: int) -> DataFrame:
    """Deal pieces evenly over ``parts`` partitions and pack each."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        rows = rows.assign(bin=best_fit_decreasing(lengths, capacity)).sort_values("bin", kind="stable")
        own = rows.groupby("bin")["length"]
        return rows.assign(
            offset=own.cumsum() - rows["length"], filled=own.transform("sum"), bins=rows["bin"].max() + 1, bound=fewest_bins(lengths, capacity)
        )[[x.split()[0] for x in PACKED_SCHEMA.split(", ")]]

    columns = [x.split()[0] for x in PIECE_SCHEMA.split(", ")]
    dealt = pieces.select(*columns, F.pmod(F.monotonically_increasing_id(), F.lit(parts)).alias("part"))
    return dealt.groupBy("part").applyInPandas(pack, PACKED_SCHEMA)


def pack_pieces(pieces: DataFrame, sequence_length: int = 4096, part_rows: int = 50_000) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in that sequence.

    ``part_rows`` pieces are packed at a time. Exchanges end once the bound for
    all pieces is met, or when one with all partitions saves nothing.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    pieces = pieces.checkpoint()
    sizes = pieces.groupBy("length").count().toPandas()  # a row per length at most
    least = fewest_bins(sizes["length"].to_numpy(np.int64), sequence_length, sizes["count"].to_numpy(np.int64))
    packed = _pack_parts(pieces, sequence_length, max(1, -(-int(sizes["count"].sum()) // part_rows))).withColumn("turn", F.lit(0)).checkpoint()
    unfilled, certified_too, turn = F.col("filled") < sequence_length, False, 0
    while packed.where("offset = 0").count() > least:
        turn += 1
        loose = unfilled if certified_too else unfilled & (F.col("bins") > F.col("bound"))
        rows, before = packed.where(loose).agg(F.count("*"), F.count_if(F.col("offset") == 0)).first()
        again = _pack_parts(packed.where(loose), sequence_length, max(1, -(-rows // part_rows))).withColumn("turn", F.lit(turn)).checkpoint()
        if again.where("offset = 0").count() < before:
            packed = packed.where(~loose).unionByName(again)
        elif certified_too:
            break
        else:
            certified_too = True
    number = F.shiftleft(F.col("turn").cast("long"), 51) + F.shiftleft(F.col("part"), 24) + F.col("bin")
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", number.alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer_file: str, sequence_length: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenise documents and pack them: ``(sequence_id, ids, pieces)`` of every sequence.

    ``ids`` are the sequence's token ids, and ``pieces`` says which piece of
    which document lies at each ``offset`` in them.
    """
    spark = docs.sparkSession
    folder = f"{scratch_root(spark)}/packing/{uuid.uuid4().hex}"
    cut = tokenized_pieces(docs, tokenizer_file, sequence_length, end_id, with_ids=True).withColumn("number", F.monotonically_increasing_id())
    cut.write.option("compression", "zstd").parquet(folder)
    pieces = spark.read.schema(cut.schema).parquet(folder)
    # Ids of documents may be null or repeated, so pieces are packed under their numbers.
    numbered = pieces.select(F.col("number").alias("doc_id"), "piece", "start", "length", "ids_crc32")
    places = pack_pieces(numbered, sequence_length).select(F.col("doc_id").alias("number"), "sequence_id", "offset")
    part = F.struct("offset", "doc_id", "piece", "start", "length", "ids")
    filled = pieces.join(places, "number").groupBy("sequence_id").agg(F.sort_array(F.collect_list(part)).alias("parts"))
    own, kind = F.transform("parts", lambda x: x.dropFields("ids")).alias("pieces"), id_type(Path(tokenizer_file).read_text())

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = batch.column("ids")
            sizes = pc.list_value_length(batch.column("lengths")).to_numpy()
            ends = np.concatenate([[0], np.cumsum(batch.column("lengths").flatten().to_numpy())])[np.concatenate([[0], np.cumsum(sizes)])]
            ids = np.frombuffer(b"".join(packed.flatten().to_pylist()), kind).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("sequence_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)), batch.column("pieces")], ["sequence_id", "ids", "pieces"])

    rows = filled.select("sequence_id", F.col("parts.ids").alias("ids"), F.col("parts.length").alias("lengths"), own)
    schema = rows.select("sequence_id", F.array().cast("array<int>").alias("ids"), "pieces").schema
    return rows.mapInArrow(unpack, schema)


def packed_pieces(sequences: DataFrame) -> DataFrame:
    """Place and checksum of every piece, read from the packed sequences."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, pieces = batch.column("ids"), batch.column("pieces")
            data, sizes, counts = ids.flatten().to_numpy().astype("<u4"), np.diff(ids.offsets.to_numpy()), np.diff(pieces.offsets.to_numpy())
            own = dict(zip(names, pieces.flatten().flatten()))
            begin = np.repeat(np.cumsum(sizes, dtype=np.int64) - sizes, counts) + own["offset"].to_numpy()
            end = begin + own["length"].to_numpy()
            own["ids_crc32"] = pa.array([zlib.crc32(data[a:b]) for a, b in zip(begin.tolist(), end.tolist())], pa.int64())
            own["sequence_id"] = pa.array(np.repeat(batch.column("sequence_id").to_numpy(), counts))
            yield pa.RecordBatch.from_arrays([own[x] for x in columns], columns)

    names = sequences.schema["pieces"].dataType.elementType.names
    schema = PIECE_SCHEMA + ", sequence_id long, offset long"
    columns = [x.split()[0] for x in schema.split(", ")]
    return sequences.mapInArrow(read, schema)
