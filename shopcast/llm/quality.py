"""Quality rules and a word model that rejects unlikely and over-regular documents.

Spark counts the words and word pairs of all documents.  From the counts comes
a modified Kneser-Ney bigram model, kept as sorted arrays of hashes: the words,
and the pairs of their places.  A document's perplexity under it is compared
with those of its language: far above the band stands noise, far below it text
that repeats the commonest pairs.

The model grows with the corpus, and each language has its own bar: of a
language with N words it keeps those that occur sqrt(N) / 100 times or more, at
least twice, and pairs from about a quarter of that.  So a rare language keeps
its common words, no more than 100 sqrt(N) words and about 400 sqrt(N) pairs can
pass, and tasks can hold the model whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopcast.llm.tables import KEY, matching
from shopcast.llm.text import (
    WHITE_SPACE, RollingHash, chunks, covered, mix, rows_of, sums, windows_inside, word_bytes, words,
)
from shopcast.plans.workspace import passing_folder, shared_root

#: A language of N words keeps at most this many times sqrt(N) words.
WORDS_KEPT = 100
#: Places 0 and 1 of the word list: any rare word, and the start of a text.
RARE, START, FIRST = 0, 1, 2
#: Log perplexities of texts of 50 words differ by this much through chance alone.
LEAST_SPREAD = 0.4
#: A pair's value is its bar (a power of two) in the top bits, then the places of its two words.
_PLACE_BITS = 29
_SHIFT = np.int64(1 << _PLACE_BITS)
#: The lowest bits of a counted word tell its language.
_LANGUAGE_BITS = np.uint64(7)
_FLUSH = 1 << 21
SCORES = (
    "doc_id long, text_hash int, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, log_perplexity double"
)


def _hashed(texts: pa.Array) -> Iterator[tuple]:
    """Chunks with their words and word hashes."""
    inside, rolling = word_bytes(WHITE_SPACE), RollingHash(6)
    for chunk in chunks(texts):
        found = words(chunk, inside)
        yield chunk, found, rolling.of_bytes(chunk.data, found.starts, found.ends)


def _counted(values: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Distinct values with their counts, added up for a few million at a time."""
    held: list[np.ndarray] = []
    for value in values:
        held.append(value)
        if sum(map(len, held)) >= _FLUSH:
            yield _count(held)
            held = []
    if held:
        yield _count(held)


def _count(held: list[np.ndarray]) -> pa.RecordBatch:
    values, counts = np.unique(np.concatenate(held), return_counts=True)
    return pa.record_batch([pa.array(values.view(np.int64)), pa.array(counts)], ["value", "n"])


def _tags(batch: pa.RecordBatch, chunk) -> np.ndarray:
    """The language of each text of a chunk as a small number; few languages share one."""
    languages = batch["language"].slice(chunk.first, chunk.last - chunk.first).to_numpy()
    return languages.astype(np.int64).view(np.uint64) & ((np.uint64(1) << _LANGUAGE_BITS) - np.uint64(1))


def _words_with_bars(values: np.ndarray, bars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct words, without their languages, and each one's lowest bar."""
    order = np.lexsort((bars, values >> _LANGUAGE_BITS))
    hashes, bars = values[order] >> _LANGUAGE_BITS, bars[order]
    first = np.ones(len(hashes), bool)
    first[1:] = hashes[1:] != hashes[:-1]
    return hashes[first], bars[first]


def _places(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Each word's place in the model, RARE for words outside it."""
    hashes = hashes >> _LANGUAGE_BITS
    if not len(vocabulary):
        return np.full(len(hashes), RARE, np.int64)
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at + FIRST, RARE)


def _pairs(places: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each word's place joined to that of the word before it."""
    before = np.empty_like(places)
    before[1:] = places[:-1]
    before[offsets[:-1][np.diff(offsets) > 0]] = START
    return before * _SHIFT + places


def discounts(count_of_counts: dict[int, int]) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and 3 or more."""
    n = [count_of_counts.get(i, 0) for i in range(5)]
    if not all(n[1:]):
        return np.array([0.0, 0.5, 0.75, 0.75])
    y = n[1] / (n[1] + 2 * n[2])
    return np.array([0.0, *(min(max(i - (i + 1) * y * n[i + 1] / n[i], 0.05), i) for i in (1, 2, 3))])


def train(documents: DataFrame) -> dict[str, np.ndarray]:
    """Count the corpus and return the model's arrays.

    ``words``: sorted hashes; ``single``: log probability by place; ``back``:
    log weight of the single-word model after each place; ``pairs``: sorted
    pairs of places; ``joint``: their log probabilities.

    ``documents`` has ``text`` and may have ``lang``; without it, or where it is
    null, texts are of one language.
    """
    spark = documents.sparkSession
    language = F.hash(F.col("lang").cast("string")) if "lang" in documents.columns else F.lit(0)
    texts = documents.select(F.col("text").cast("string"), language.alias("language"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _counted(
            (hashes >> _LANGUAGE_BITS << _LANGUAGE_BITS) + np.repeat(_tags(batch, chunk), np.diff(found.offsets))
            for batch in batches for chunk, found, hashes in _hashed(batch["text"])
        )

    tag = F.col("value").bitwiseAND((1 << int(_LANGUAGE_BITS)) - 1)
    with passing_folder(spark, "word-counts") as folder:
        texts.mapInArrow(count_words, "value long, n long").groupBy("value").agg(F.sum("n").alias("n")).write.parquet(folder)
        counts = spark.read.parquet(folder)
        sizes = counts.groupBy(tag.alias("tag")).agg(F.sum("n").alias("n"), F.count("*").alias("types")).collect()
        bars, types = {r.tag: max(2.0, r.n**0.5 / WORDS_KEPT) for r in sizes}, sum(r.types for r in sizes)
        bar = F.element_at(F.create_map(*(F.lit(x) for item in bars.items() for x in item)), tag) if bars else F.lit(2.0)
        common = counts.where(F.col("n") >= bar).select("value", F.ceil(F.log2(bar)).cast("long").alias("bar")).toArrow()
    vocabulary, levels = _words_with_bars(common["value"].to_numpy().view(np.uint64), common["bar"].to_numpy())
    highest = int(np.ceil(np.log2(max(bars.values(), default=2.0))))
    shared = spark.sparkContext.broadcast((vocabulary, np.append([highest] * FIRST, levels).astype(np.int64)))
    size = len(vocabulary) + FIRST

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, levels = shared.value

        def pairs(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
            values = _pairs(_places(vocabulary, hashes), offsets)
            left, right = values // _SHIFT, values % _SHIFT
            return (np.minimum(levels[left], levels[right]) * size + left) * size + right

        yield from _counted(pairs(hashes, found.offsets) for batch in batches for _, found, hashes in _hashed(batch["text"]))

    # Numbers no larger than the model needs are shuffled: they compress better than ones with gaps between their parts.
    value = f"shiftleft(value div {size} div {size}, {2 * _PLACE_BITS}) + shiftleft(value div {size} % {size}, {_PLACE_BITS}) + value % {size}"
    with passing_folder(spark, "pair-counts") as folder:
        counts = texts.mapInArrow(count_pairs, "value long, n long").groupBy("value").agg(F.sum("n").alias("n"))
        counts.selectExpr(f"{value} as value", "n").write.parquet(folder)
        cut, first, second, kept = _pair_tables(spark.read.parquet(folder))

    before, free, seen = np.zeros(size), np.zeros(size), np.zeros(size)
    before[first["place"].to_numpy()], free[first["place"].to_numpy()] = first["n"].to_numpy(), first["free"].to_numpy()
    seen[second["place"].to_numpy()] = second["n"].to_numpy()
    kinds = max(seen.sum(), 1)
    own = discounts(dict(enumerate(np.bincount(np.minimum(seen, 5).astype(int), minlength=6))))[np.minimum(seen, 3).astype(int)]
    single = (seen - own) / kinds + max(own.sum(), 1e-9) / kinds / size
    back = np.where(before > 0, free / np.maximum(before, 1), 1.0)

    values, n = kept["value"].to_numpy() & np.int64((1 << 2 * _PLACE_BITS) - 1), kept["n"].to_numpy()
    order = np.argsort(values)
    values, n = values[order], n[order]
    left, right = values // _SHIFT, values % _SHIFT
    joint = (n - cut[np.minimum(n, 3)]) / before[left] + back[left] * single[right]
    single[RARE] /= max(types - len(vocabulary), 1)
    joint[right == RARE] /= max(types - len(vocabulary), 1)
    return {
        "words": vocabulary, "pairs": values, "joint": np.log(joint).astype(np.float32),
        "single": np.log(single).astype(np.float32), "back": np.log(np.maximum(back, 1e-9)).astype(np.float32),
    }


def _pair_tables(pairs: DataFrame) -> tuple[np.ndarray, pa.Table, pa.Table, pa.Table]:
    """Discounts, sums by first and by second word, and the pairs that pass their bar."""
    cut = discounts(dict(pairs.where("n < 5").groupBy("n").count().collect()))
    taken = F.element_at(F.array(*map(F.lit, cut[1:].tolist())), F.least("n", F.lit(3)).cast("int"))
    is_kept = 4 * F.col("n") >= F.pow(F.lit(2), F.shiftright("value", 2 * _PLACE_BITS))
    place = int(_SHIFT) - 1
    by_first = pairs.groupBy(F.shiftright("value", _PLACE_BITS).bitwiseAND(place).alias("place")).agg(
        F.sum("n").alias("n"), F.sum(F.when(is_kept, taken).otherwise(F.col("n"))).alias("free")
    )
    by_second = pairs.groupBy(F.col("value").bitwiseAND(place).alias("place")).agg(F.count("*").alias("n"))
    return cut, by_first.toArrow(), by_second.toArrow(), pairs.where(is_kept).toArrow()


def log_probabilities(model: dict[str, np.ndarray], hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Log probability of each word after the one before it."""
    places = _places(model["words"], hashes)
    pairs = _pairs(places, offsets)
    result = model["back"][pairs // _SHIFT] + model["single"][places]
    if len(model["pairs"]):
        at = np.minimum(np.searchsorted(model["pairs"], pairs), len(model["pairs"]) - 1)
        result = np.where(model["pairs"][at] == pairs, model["joint"][at], result)
    return result


def repeated_words(hashes: np.ndarray, offsets: np.ndarray, width: int = 3) -> np.ndarray:
    """Number of words of each text in runs of ``width`` that the text has twice or more."""
    starts = windows_inside(offsets, width)
    keys = RollingHash(6).runs(hashes, width)[starts] ^ mix(rows_of(offsets)[starts].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    return sums(covered(len(hashes), starts[twice], width), offsets)


def repeated_lines(chunk, word_starts: np.ndarray) -> np.ndarray:
    """Number of lines of each text that have a word and equal an earlier line."""
    breaks = np.flatnonzero(chunk.data == 0x0A)
    starts = np.union1d(chunk.offsets[:-1], breaks + 1)
    starts = starts[starts < len(chunk.data)]
    ends = np.append(starts[1:], len(chunk.data)) if len(starts) else starts
    ends = ends - (chunk.data[ends - 1] == 0x0A)
    with_word = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends = starts[with_word], ends[with_word]
    row = np.searchsorted(chunk.offsets, starts, "right") - 1
    keys = RollingHash(6).of_bytes(chunk.data, starts, ends) ^ mix(row.astype(np.uint64))
    _, firsts = np.unique(keys, return_index=True)
    return np.bincount(row, minlength=len(chunk.offsets) - 1) - np.bincount(row[firsts], minlength=len(chunk.offsets) - 1)


def judge(documents: DataFrame, above: float = 4.0, below: float = 16.0) -> DataFrame:
    """Measure every document and decide whether to keep it.

    ``documents`` has ``doc_id``, ``text`` and ``lang``.  ``base_failed`` tells
    that a text has fewer than 50 words or that repeated runs of three words
    make up over half of them.  Others are ``kept`` if their log perplexity is at
    most ``above`` deviations over their language's median and at most ``below``
    under it.  The lower side is wider, as texts that have copies are likelier
    than others.  The deviation is the median distance from the median, so
    outliers do not widen the band.  Copies count once in both medians, and the
    deviation is ``LEAST_SPREAD`` at least, so that a language with few or much
    alike texts keeps its other ones.

    Null and empty texts have no words and fail.  A null language is a language
    of its own.  Repeated rows count as often as they occur and agree.
    """
    spark = documents.sparkSession
    shared_root(spark)
    model = spark.sparkContext.broadcast(train(documents))
    symbol = np.zeros(256, bool)
    symbol[list(b"#*$%&|<>")] = True

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, found, hashes in _hashed(batch["text"]):
                n = np.diff(found.offsets)
                chars = np.append(0, np.cumsum((chunk.data & 0xC0) != 0x80))
                scores = np.append(0.0, np.cumsum(log_probabilities(model.value, hashes, found.offsets), dtype=float))
                measures = [
                    n,
                    sums(chars[found.ends] - chars[found.starts], found.offsets),
                    sums(symbol[chunk.data], chunk.offsets),
                    repeated_lines(chunk, found.starts),
                    repeated_words(hashes, found.offsets),
                    -np.diff(scores[found.offsets]) / np.maximum(n, 1),
                ]
                rows = batch.select([*KEY, "lang"]).slice(chunk.first, chunk.last - chunk.first)
                yield pa.record_batch([*rows.columns, *map(pa.array, measures)], [c.split()[0] for c in SCORES.split(", ")])

    rows = documents.select(
        F.col("doc_id").cast("long"), F.hash("text").alias("text_hash"),
        F.col("lang").cast("string"), F.col("text").cast("string"),
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    scored = rows.mapInArrow(measure, SCORES).withColumn("base_failed", failed).checkpoint()
    passed = scored.where(~F.col("base_failed")).groupBy("lang", "text_hash").agg(F.min("log_perplexity").alias("log_perplexity"))
    middle = passed.groupBy("lang").agg(_median(F.col("log_perplexity")).alias("middle"))
    spread = _with_language(passed, middle).groupBy("lang").agg(
        F.first("middle").alias("middle"), _median(F.abs(F.col("log_perplexity") - F.col("middle"))).alias("spread")
    )
    deviation = F.greatest("spread", F.lit(LEAST_SPREAD))
    banded = _with_language(scored, spread).withColumns(
        {"lower": F.col("middle") - below * deviation, "upper": F.col("middle") + above * deviation}
    )
    kept = ~F.col("base_failed") & F.col("log_perplexity").between(F.col("lower"), F.col("upper"))
    return banded.withColumn("kept", kept).drop("middle", "spread")


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents, all columns kept, that ``judge`` keeps."""
    return matching(documents, judge(documents).where("kept"))


def _median(value: Column) -> Column:
    return F.percentile_approx(value, 0.5, 10_000)


def _with_language(rows: DataFrame, notes: DataFrame) -> DataFrame:
    notes = notes.withColumnRenamed("lang", "_lang")
    return rows.join(notes, F.col("lang").eqNullSafe(F.col("_lang")), "left").drop("_lang")
