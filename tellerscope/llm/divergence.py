"""How the sources of a language differ in their use of words, by exact counts.

The documents are read twice. The first pass counts in how many documents of a
language each term occurs and keeps the terms of ``min_documents`` or more.
Shards of these terms get a minimal perfect hash, which stores its terms: a word
of the second pass finds its slot in a few array lookups, and the term stored
there tells whether it is that word. Each task counts in dense arrays, one slot
per kept term and group, and hands on the filled slots. The hashes are broadcast
up to ``TERMS_AT_ONCE`` terms at a time; a larger vocabulary takes more passes.

A group is a (lang, source) that occurs; null counts as ''. The share of a term is
``1 + floor(10**9 * (count + 5) / (all + 5 * terms))``, in whole numbers. A
document without text has no terms but makes its group occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerscope.llm.texts import LOWER, NOT_LETTERS, mix, numbered_words, text_bytes, text_slices
from tellerscope.session import ensure_checkpoint_dir

SHARD_TERMS = 100_000
TERMS_AT_ONCE = 5_000_000
HELD_COUNTS = 1 << 24
BLOCK_SLOTS = 1 << 14
BLOCK_CELLS = 1 << 22
SMOOTHING = 5
SLOT_BITS = 32


def _terms(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct terms of some texts, the number of every term in order, and the first one of every text."""
    return numbered_words(column, ~NOT_LETTERS[LOWER][text_bytes(column)[0]], lower=True)


def hash_terms(terms: list[str], seed: int = 0) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(x, seed) for x in terms), np.uint64, len(terms))


def perfect_hash(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots 0, 1, ... for distinct hashes: ``(levels, slots)`` for ``find_slots``.

    A hash that is alone at its position of a level has its slot there; the
    others go on to the next, smaller level.
    """
    levels, taken, rest = [], [], hashes
    while len(rest):
        size, level = 2 * len(rest), len(levels)
        at = (mix(rest + np.uint64(level)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(size)
        taken.append(alone)
        rest = rest[~alone[at]]
    taken = np.concatenate([*taken, np.zeros(0, bool)])
    return np.array(levels, np.int64), np.where(taken, np.cumsum(taken) - 1, -1).astype(np.int32)


def find_slots(hashes: np.ndarray, levels: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Slot of every hash; one that was not there at the start gets any slot, or -1."""
    found, rest, begin = np.full(len(hashes), -1, np.int64), np.arange(len(hashes)), 0
    for level, size in enumerate(levels.tolist()):
        at = (mix(hashes[rest] + np.uint64(level)) % np.uint64(size)).astype(np.int64)
        found[rest] = slots[begin + at]
        rest, begin = rest[found[rest] < 0], begin + size
    return found


def kept_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """``(lang, term)`` of every term in at least ``min_documents`` documents of a language."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=16 << 20):
            terms, numbers, first = _terms(batch.column("text"))
            langs = batch.column("lang").dictionary_encode()
            size = max(1, len(terms))
            once = np.unique(np.repeat(np.arange(batch.num_rows), np.diff(first)) * size + numbers)
            pairs, documents = np.unique(langs.indices.to_numpy()[once // size].astype(np.int64) * size + once % size, return_counts=True)
            columns = [langs.dictionary.take(pa.array(pairs // size)), terms.take(pa.array(pairs % size)).cast(pa.string()), pa.array(documents)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "term", "documents"])

    found = docs.select("lang", "text").mapInArrow(read, "lang string, term string, documents long")
    return found.groupBy("lang", "term").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= min_documents).select("lang", "term")


def hashed_shards(terms: DataFrame) -> DataFrame:
    """Perfect hashes of ``(lang, term)`` rows: ``(lang, shards, shard, seed, levels, slots, terms)``, terms by slot."""

    def build(rows: pa.Table) -> pa.Table:
        terms, seed = rows.column("term").to_pylist(), 0
        hashes = hash_terms(terms)
        while len(np.unique(hashes)) < len(hashes):
            seed += 1
            hashes = hash_terms(terms, seed)
        levels, slots = perfect_hash(hashes)
        order = np.argsort(find_slots(hashes, levels, slots))
        row = {x: rows.column(x)[0].as_py() for x in ("lang", "shards", "shard")}
        return pa.Table.from_pylist([row | {"seed": seed, "levels": levels.tobytes(), "slots": slots.tobytes(), "terms": [terms[k] for k in order]}], schema)

    schema = pa.schema([("lang", pa.string()), ("shards", pa.int64()), ("shard", pa.int64()), ("seed", pa.int64()), ("levels", pa.binary()), ("slots", pa.binary()), ("terms", pa.list_(pa.string()))])
    sizes = terms.groupBy("lang").agg(F.ceil(F.count("*") / SHARD_TERMS).alias("shards"))
    dealt = terms.join(sizes, "lang").withColumn("shard", F.pmod(F.xxhash64("term"), F.col("shards")))
    # Dealt by both keys, as a language may hold most terms.
    return dealt.repartition("lang", "shard").groupBy("lang", "shard").applyInArrow(build, "lang string, shards long, shard long, seed long, levels binary, slots binary, terms array<string>")


class TermSlots:
    """Slots of the terms of some shards, as one row of dense counts per language."""

    def __init__(self, shards: list[tuple]):
        self.shards, self.ids = {}, {}
        for lang, shard, seed, levels, slots, terms in shards:
            own = self.ids.setdefault(lang, [])
            place = sum(map(len, own))
            self.shards.setdefault(lang, []).append((place, seed, np.frombuffer(levels, np.int64), np.frombuffer(slots, np.int32), pa.array(terms, pa.large_string())))
            own.append((shard << SLOT_BITS) + np.arange(len(terms)))
        self.ids = {lang: np.concatenate(own) for lang, own in self.ids.items()}

    def find(self, lang: str, terms: pa.Array, hashes: dict[int, np.ndarray]) -> np.ndarray:
        """Place of every term in the dense counts of the language, -1 for those not kept; ``hashes`` keeps the terms' hashes by seed."""
        found = np.full(len(terms), -1, np.int64)
        for place, seed, levels, slots, stored in self.shards.get(lang, []):
            if seed not in hashes:
                hashes[seed] = hash_terms(terms.to_pylist(), seed)
            slot = find_slots(hashes[seed], levels, slots)
            maybe = np.flatnonzero(slot >= 0)
            same = pc.equal(stored.take(pa.array(slot[maybe])), terms.take(pa.array(maybe))).to_numpy(zero_copy_only=False)
            found[maybe[same]] = place + slot[maybe[same]]
        return found


def _recount(docs: DataFrame, shards: list[tuple]) -> DataFrame:
    """Occurrences of the shards' terms in every group: ``(lang, source, id, count)`` per task."""
    shared = docs.sparkSession.sparkContext.broadcast(shards)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, held = TermSlots(shared.value), {}

        def filled() -> Iterator[pa.RecordBatch]:
            for (lang, source), counts in held.items():
                at = np.flatnonzero(counts)
                columns = [pa.repeat(pa.scalar(lang), len(at)), pa.repeat(pa.scalar(source), len(at)), pa.array(slots.ids[lang][at]), pa.array(counts[at])]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "id", "count"])
            held.clear()

        for batch in text_slices(batches, max_bytes=16 << 20):
            terms, numbers, first = _terms(batch.column("text"))
            groups, places, hashes = list(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())), {}, {}
            for k, group in enumerate(groups):
                lang = group[0]
                if lang not in slots.ids or first[k] == first[k + 1]:
                    continue
                if lang not in places:
                    places[lang] = slots.find(lang, terms, hashes)
                if group not in held:
                    if sum(map(len, held.values())) > HELD_COUNTS:
                        yield from filled()
                    held[group] = np.zeros(len(slots.ids[lang]), np.int64)
                own = places[lang][numbers[first[k]:first[k + 1]]]
                np.add.at(held[group], own[own >= 0], 1)
        yield from filled()

    return docs.mapInArrow(count, "lang string, source string, id long, count long")


def _share(count: Column) -> Column:
    """Smoothed share of a term in billionths, for a group of ``total`` occurrences of ``terms`` terms."""
    smoothed = (count + SMOOTHING).cast("decimal(19,0)") * F.lit(10**9).cast("decimal(10,0)")
    return F.call_function("div", smoothed, (F.col("total") + SMOOTHING * F.col("terms")).cast("decimal(19,0)")) + 1


def _pair_sums(groups: DataFrame, cells: DataFrame, shards: DataFrame) -> DataFrame:
    """Summed differences of shares between any two sources of a language: ``(lang, source, item, value)``.

    The slots of a language are dealt in blocks; each sees all its sources, and
    their number sets how many slots it has.
    """
    most = groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 1
    width = max(1, min(BLOCK_SLOTS, BLOCK_CELLS // most))
    last = F.ceil(F.size("terms") / width).cast("long") - 1
    blocks = shards.select("lang", "shard", F.size("terms").alias("size"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("part"))
    blocks = blocks.select("lang", "shard", "part", F.least(F.lit(width), F.col("size") - F.col("part") * width).cast("long").alias("slots"))
    slot = F.col("id").bitwiseAND((1 << SLOT_BITS) - 1)
    shares = cells.select("lang", "source", F.shiftright("id", SLOT_BITS).alias("shard"), F.floor(slot / width).alias("part"), F.struct((slot % width).alias("slot"), "share").alias("cell"))
    shares = shares.groupBy("lang", "source", "shard", "part").agg(F.collect_list("cell").alias("cells"))
    rows = groups.select("lang", "source", "least").join(blocks, "lang").join(shares, ["lang", "source", "shard", "part"], "left")

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        matrix = np.repeat(rows.column("least").to_numpy()[:, None], rows.column("slots")[0].as_py(), axis=1)
        cells = rows.column("cells").combine_chunks()
        sizes = pc.list_value_length(cells).fill_null(0).to_numpy()
        slots, values = cells.flatten().flatten()
        matrix[np.repeat(np.arange(len(sizes)), sizes), slots.to_numpy()] = values.to_numpy()
        number = len(sizes)
        sums = np.concatenate([np.abs(matrix - own).sum(axis=1) for own in matrix])
        one, other = np.repeat(np.arange(number), number), np.tile(np.arange(number), number)
        sources, apart = rows.column("source"), one != other
        columns = [pa.repeat(rows.column("lang")[0], int(apart.sum())), sources.take(pa.array(one[apart])), sources.take(pa.array(other[apart])), pa.array(sums[apart])]
        return pa.table(columns, ["lang", "source", "item", "value"])

    found = rows.repartition("lang", "shard", "part").groupBy("lang", "shard", "part").applyInArrow(compare, "lang string, source string, item string, value long")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: what sets each source of a language apart.

    Part ``pair`` ranks all other sources of the language by the summed
    difference of their shares. Part ``term`` ranks the ``top_terms`` terms
    that the source uses more than its language does.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), F.coalesce("text", F.lit("")).alias("text"))
    shards = hashed_shards(kept_terms(docs, min_documents)).checkpoint()
    at_once = TERMS_AT_ONCE // (2 * SHARD_TERMS)
    turns = -(-shards.count() // at_once)
    numbered = shards.withColumn("turn", F.pmod(F.xxhash64("lang", "shard"), F.lit(max(1, turns))))
    counted = None
    for turn in range(turns):
        own = [tuple(x) for x in numbered.where(F.col("turn") == turn).select("lang", "shard", "seed", "levels", "slots", "terms").toLocalIterator()]
        found = _recount(docs, own)
        counted = found if counted is None else counted.unionByName(found)
    if counted is None:
        counted = spark.createDataFrame([], "lang string, source string, id long, count long")
    counted = counted.groupBy("lang", "source", "id").agg(F.sum("count").alias("count")).checkpoint()

    sizes = shards.groupBy("lang").agg(F.sum(F.size("terms")).alias("terms"))
    totals = counted.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = groups.na.fill(0, ["total", "terms"]).withColumn("least", F.when(F.col("terms") > 0, _share(F.lit(0))))
    cells = counted.join(groups.select("lang", "source", "total", "terms"), ["lang", "source"]).select("lang", "source", "id", "count", _share(F.col("count")).alias("share"))

    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").where("source != item")
    pairs = pairs.join(_pair_sums(groups, cells, shards), ["lang", "source", "item"], "left").na.fill(0, ["value"])
    own = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(own).alias("rank"))

    usual = counted.groupBy("lang", "id").agg(F.sum("count").alias("count"))
    whole = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.first("terms").alias("terms"))
    usual = usual.join(whole, "lang").select("lang", "id", _share(F.col("count")).alias("usual"))
    names = shards.select("lang", "shard", F.posexplode("terms").alias("slot", "item")).select("lang", (F.shiftleft("shard", SLOT_BITS) + F.col("slot")).alias("id"), "item")
    above = cells.join(usual, ["lang", "id"]).where("share > usual").join(names, ["lang", "id"])
    above = above.select("lang", "source", F.lit("term").alias("part"), "item", (F.col("share") - F.col("usual")).alias("value"))
    above = above.withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= top_terms)
    return pairs.unionByName(above)
