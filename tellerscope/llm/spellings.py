"""Group spelling variants: words one edit apart, the rare one under the frequent one.

Words are cut into grams of variable length. A dictionary holds the grams that
many words have; a gram starts with two letters and takes in one more for as
long as the dictionary has it, so frequent beginnings get longer grams and no
list of words grows out of hand. One edit affects a gram only inside its
letters. The two rarest grams of a word that lie in different halves are never
both affected, so every near word is in the list of one of them. These lists are
joined with the words and each pair is verified.

Every pair is found from its longer word, or either one if both are as long; in
the other word the gram stands at the same place, or one earlier if a letter
before it is missing there.

Rows: null and empty texts have no words, and repeated rows count as often as
they occur. Words are runs of A-Z, a-z and À-ÿ; only A-Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerscope.llm.texts import GRAM_FACTOR, STOPPABLE, mix, numbered_words, text_bytes, text_slices
from tellerscope.session import ensure_checkpoint_dir

SHORTEST_GRAM = 2
LONGEST_GRAM = 6
ACCENTED = 0xC3  # the UTF-8 byte before the second byte of À-ÿ
DICTIONARY_SHARE = 2000
HELD_GRAMS = 4_000_000


def letters_inside(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to letters A-Z, a-z or À-ÿ."""
    inside = STOPPABLE[data] | (data == ACCENTED)
    inside[1:] |= data[:-1] == ACCENTED
    return inside


def count_words(docs: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """``(word, n)`` of every word of ``min_length`` letters that occurs ``min_count`` times in all texts."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=16 << 20):
            words, numbers, _ = numbered_words(batch.column("text"), letters_inside(text_bytes(batch.column("text"))[0]), lower=True)
            long = pc.greater_equal(pc.utf8_length(words), min_length)
            counts = pa.array(np.bincount(numbers, minlength=len(words)))
            yield pa.RecordBatch.from_arrays([words.filter(long).cast(pa.string()), counts.filter(long)], ["word", "n"])

    return docs.select("text").mapInArrow(read, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One byte per letter of all words, and where each word starts (and the last one ends)."""
    data, offsets = text_bytes(words)
    second = np.concatenate([[False], data[:-1] == ACCENTED])[:len(data)]
    kept = data != ACCENTED
    return np.where(second, data + np.uint8(0x40), data)[kept], np.concatenate([[0], np.cumsum(kept)])[offsets]


def _longer(codes: np.ndarray, letters: np.ndarray, size: int) -> np.ndarray:
    """Grams of ``size`` letters from those with one less; those that run over the end are of no use."""
    return codes << np.uint64(8) | np.concatenate([letters[size - 1:], np.zeros(min(size - 1, len(letters)), np.uint8)]).astype(np.uint64)


def frequent_grams(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Grams that more than one in ``DICTIONARY_SHARE`` words have, in order, and how often they occur.

    With words of ten letters these are 20,000 per gram length at most, whatever the number of words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))], 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            codes, where = np.unique(np.concatenate([x for x, _ in held]), return_inverse=True)
            return codes, np.bincount(where, np.concatenate([x for _, x in held]), len(codes)).astype(np.int64)

        for batch in text_slices(batches, "word"):
            letters, starts = _letters(batch.column("word"))
            room, codes = np.repeat(starts[1:], np.diff(starts)) - np.arange(len(letters)), letters.astype(np.uint64)
            for length in range(2, LONGEST_GRAM + 1):
                codes = _longer(codes, letters, length)
                if length >= SHORTEST_GRAM:
                    held.append(np.unique(codes[room >= length], return_counts=True))
                    size += len(held[-1][0])
            if size > HELD_GRAMS:
                held = [merged()]
                size = 0
        codes, counts = merged()
        yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(counts)], ["gram", "n"])

    least = words.count() // DICTIONARY_SHARE
    found = words.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") > least).orderBy("gram").toPandas()
    return found["gram"].to_numpy(np.uint64), found["n"].to_numpy(np.int64)


def variable_grams(letters: np.ndarray, starts: np.ndarray, longest: np.ndarray, dictionary: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code, length and frequency of the gram at every letter (length 0 where none starts).

    ``longest`` limits the grams of each word. A gram outside the dictionary has frequency 0.
    """
    grams, counts = dictionary
    sizes = np.diff(starts)
    limit = np.minimum(np.repeat(starts[1:], sizes) - np.arange(len(letters)), np.repeat(longest, sizes))
    codes = _longer(letters.astype(np.uint64), letters, SHORTEST_GRAM)
    lengths, frequency = np.where(limit >= SHORTEST_GRAM, SHORTEST_GRAM, 0), np.zeros(len(letters), np.int64)
    growing = np.flatnonzero(lengths)
    for length in range(SHORTEST_GRAM, LONGEST_GRAM + 1):
        at = np.minimum(np.searchsorted(grams, codes[growing]), max(0, len(grams) - 1))
        known = grams[at] == codes[growing] if len(grams) else np.zeros(len(growing), bool)
        frequency[growing] = np.where(known, counts[at] if len(grams) else 0, 0)
        growing = growing[known & (limit[growing] > length)]
        if length < LONGEST_GRAM:
            codes[growing] = codes[growing] << np.uint64(8) | letters[growing + length]
            lengths[growing] = length + 1
    return codes, lengths, frequency


def longest_gram(sizes: np.ndarray) -> np.ndarray:
    """Longest grams of a word: they fit into either half of it and of a word with one letter more."""
    return np.minimum(LONGEST_GRAM, sizes // 2)


def _keys(codes: np.ndarray, places: np.ndarray, lengths: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Names of the lists of words of ``sizes`` letters with a gram at ``places``."""
    return mix(mix(codes * GRAM_FACTOR + lengths.astype(np.uint64)) + (sizes << 32 | places).astype(np.uint64)).view(np.int64)


def _listed(words: DataFrame, dictionary: tuple) -> DataFrame:
    """Every word in the lists of all its grams: ``(key, near, near_n)``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "word"):
            letters, starts = _letters(batch.column("word"))
            sizes = np.diff(starts)
            codes, lengths, _ = variable_grams(letters, starts, longest_gram(sizes), dictionary)
            at, row = np.flatnonzero(lengths), np.repeat(np.arange(len(sizes)), sizes)
            row = row[at]
            keys, own = _keys(codes[at], at - starts[row], lengths[at], sizes[row]), batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(keys), own.column("word"), own.column("n")], ["key", "near", "near_n"])

    return words.mapInArrow(read, "key long, near string, near_n long")


def _searching(words: DataFrame, dictionary: tuple) -> DataFrame:
    """Lists that hold every near word of the same length, or of one letter less: ``(key, word, n)``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "word"):
            letters, starts = _letters(batch.column("word"))
            sizes = np.diff(starts)
            half, found = starts[:-1] + sizes // 2, []
            for less in (0, 1):
                codes, lengths, frequency = variable_grams(letters, starts, longest_gram(sizes - less), dictionary)
                place = np.arange(len(letters))
                middle = np.repeat(half, sizes)
                usable = (lengths > 0) & ((place >= middle) | (place + lengths <= middle))
                # The rarest gram of each half, and of equally rare ones the longest.
                cost = np.where(usable, (frequency << 3 | LONGEST_GRAM - lengths) * len(letters) + place, np.iinfo(np.int64).max)
                best = np.minimum.reduceat(cost, np.stack([starts[:-1], half], axis=1).ravel()) % max(1, len(letters)) if len(sizes) else place
                # A letter missing in the first half moves the gram of the second half.
                moved = np.tile([0, less], len(sizes))
                row = np.repeat(np.arange(len(sizes)), 2)
                found.append((row, _keys(codes[best], best - starts[row] - moved, lengths[best], sizes[row] - less)))
            own = batch.take(pa.array(np.concatenate([x for x, _ in found])))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([x for _, x in found])), own.column("word"), own.column("n")], ["key", "word", "n"])

    return words.mapInArrow(read, "key long, word string, n long")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words one inserted, deleted or replaced letter apart, both ways round: ``(word, n, near, near_n)``.

    Words of ``(word, n)`` need four letters or more.
    """
    dictionary = frequent_grams(words)
    same = F.length("word") == F.length("near")
    one_way = _searching(words, dictionary).join(_listed(words, dictionary), "key").where((~same | (F.col("word") < F.col("near"))) & (F.levenshtein("word", "near", 1) == 1))
    one_way = one_way.select("word", "n", "near", "near_n").distinct()
    return one_way.select("word", "n", F.explode(F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))).alias("pair")).select("pair.*")


def _with_roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the forms of ``(word, form)`` lead in the end. Every round doubles the steps taken."""
    links = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        on = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if links.join(on, "root", "left_semi").isEmpty():
            return links
        links = links.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of every word in the texts.

    ``form`` is the most frequent word one edit away (of equals the first by
    code points), if it occurs ``times`` as often, and ``root`` the last of the
    forms that follow from there.
    """
    if min_length < 2 * SHORTEST_GRAM:
        raise ValueError(f"min_length must be {2 * SHORTEST_GRAM} letters or more")
    ensure_checkpoint_dir(docs.sparkSession)
    words = count_words(docs, min_length, min_count).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    found = words.join(near, "word", "left").withColumn("form_n", F.when(-F.col("best.order") >= times * F.col("n"), -F.col("best.order")))
    found = found.select("word", F.when(F.col("form_n").isNotNull(), F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n").checkpoint()
    roots = _with_roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
