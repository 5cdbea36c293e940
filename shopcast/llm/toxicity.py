"""Toxicity scores from a string kernel that sees through altered spellings.

Two words are alike if they share ordered letter triples, also with up to two
other characters between the letters, which count less (a gap-weighted
subsequence kernel).  ``idiot``, ``idixot`` and ``i-d-i-o-t`` stay alike.  The
kernel of two sentences is the sum over their pairs of words.  The Nystroem
method describes a sentence by its kernel with a few dozen landmarks, pieces of
words that tell toxic from other texts, and a linear support vector machine
learns from there.  A document is as toxic as its worst sentence.

Documents carry one label for all their sentences, so after a first fit only
those sentences of a toxic document stay toxic that look it.

As a sentence's score is a sum over its words, a task computes each distinct
word's part once and looks it up from then on.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from shopcast.llm.text import WHITE_SPACE, RollingHash, chunks, lower_ascii, word_bytes, words

#: Documents of either label to learn from, and the longest text among them in bytes.
SAMPLE_DOCUMENTS, SAMPLE_BYTES = 1200, 20_000
#: Pieces of words to compare with, at most.
LANDMARKS = 128
#: How many standard deviations a landmark's share of toxic texts must exceed that of others.
#: The first few landmarks need only two.
CERTAIN, FEWEST = 5, 10
#: Distances between the first and second and the second and third letter of a triple.
STEPS = ((1, 1), (1, 2), (2, 1), (2, 2), (1, 3), (3, 1))
#: What each skipped character leaves of a triple's weight.
DECAY = 0.75
#: Lengths of the pieces of words that can become landmarks.
PIECES = (4, 5)
#: Longer sentences are scored in parts of this many words.
SENTENCE_WORDS = 40
#: Distinct words whose part a task remembers.
CACHE_WORDS = 1 << 20

_SYMBOLS = np.zeros(256, np.uint8)
_SYMBOLS[ord("a") : ord("z") + 1] = np.arange(1, 27)
_SYMBOLS[ord("0") : ord("9") + 1] = np.arange(27, 37)
#: The last bytes of other letters stand for them; their lead bytes say little and are left out.
_SYMBOLS[0x80:0xC0] = np.arange(37, 101)
_BITS = 7


class Terms(NamedTuple):
    """Words of a chunk as symbols, the sentence each is in and the text each sentence is in."""

    symbols: np.ndarray
    edges: np.ndarray
    sentences: np.ndarray
    texts: np.ndarray


def terms(chunk) -> Terms:
    """Words reduced to letters and digits; neighbouring single letters make one word.

    A sentence ends at a line's end and at ``.``, ``!`` or ``?`` before white space.
    """
    data = lower_ascii(chunk.data)
    found = words(chunk, word_bytes(WHITE_SPACE))
    symbols = _SYMBOLS[data]
    before = np.append(0, np.cumsum(symbols > 0))
    single = before[found.ends] - before[found.starts] == 1
    ends = np.append(0, np.cumsum(data == ord("\n")))[found.starts]
    stops = np.isin(data[found.ends - 1], (ord("."), ord("!"), ord("?"))) & ~single
    text = np.repeat(np.arange(len(chunk.offsets) - 1), np.diff(found.offsets))
    fresh = np.ones(len(text), bool)
    fresh[1:] = stops[:-1] | (ends[1:] != ends[:-1]) | (text[1:] != text[:-1])
    sentence = np.cumsum(fresh) - 1
    first = np.flatnonzero(fresh)
    fresh |= (np.arange(len(text)) - first[sentence]) % SENTENCE_WORDS == 0 if len(text) else False
    begins = fresh.copy()
    begins[1:] |= ~(single[1:] & single[:-1])
    edges = np.append(before[found.starts][begins], before[-1])
    return Terms(symbols[symbols > 0], edges, (np.cumsum(fresh) - 1)[begins], text[fresh])


def triples(symbols: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's distinct letter triples: the word, the triple's code and its weight."""
    owner = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    symbols = symbols.astype(np.int64)
    keys, weights = [], []
    for first, second in STEPS:
        span = first + second
        if len(symbols) > span:
            inside = np.flatnonzero(owner[span:] == owner[:-span])
            code = (symbols[inside] << 2 * _BITS) | (symbols[inside + first] << _BITS) | symbols[inside + span]
            keys.append((owner[inside] << 3 * _BITS) | code)
            weights.append(np.full(len(inside), DECAY ** (span - 2), np.float32))
    if not keys or not sum(map(len, keys)):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32)
    keys, weights = np.concatenate(keys), np.concatenate(weights)
    order = np.argsort(keys, kind="stable")
    keys, weights = keys[order], weights[order]
    firsts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[firsts] >> 3 * _BITS, keys[firsts] & ((1 << 3 * _BITS) - 1), np.add.reduceat(weights, firsts)


class Landmarks:
    """Kernel values of words with a fixed list of strings."""

    #: Words count the less the longer they are, but less so than by a full normalisation,
    #: so an insult with a long ending stays near the insult.
    LENGTH_POWER = 0.7
    #: Raises likeness to a power, so that many slightly similar words don't add up to an insult.
    SHARPNESS = 3

    def __init__(self, symbols: np.ndarray, edges: np.ndarray) -> None:
        owner, code, weight = triples(symbols, edges)
        norms = np.bincount(owner, weight**2, len(edges) - 1) ** (self.LENGTH_POWER / 2)
        known, row = np.unique(code, return_inverse=True)
        self.rows = np.full(1 << 3 * _BITS, -1, np.int32)
        self.rows[known] = np.arange(len(known))
        self.weights = np.zeros((len(known), len(edges) - 1), np.float32)
        self.weights[row, owner] = weight / norms[owner]

    def kernel(self, symbols: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """One row per word, one column per landmark."""
        found = np.zeros((len(edges) - 1, self.weights.shape[1]), np.float32)
        owner, code, weight = triples(symbols, edges)
        if not len(owner):
            return found
        norms = np.bincount(owner, weight**2, len(edges) - 1)
        row = self.rows[code]
        owner, row, weight = owner[row >= 0], row[row >= 0], weight[row >= 0]
        weight = weight / norms[owner] ** (self.LENGTH_POWER / 2)
        firsts = np.flatnonzero(np.diff(owner, prepend=-1))
        if len(firsts):
            found[owner[firsts]] = np.add.reduceat(self.weights[row] * weight[:, None].astype(np.float32), firsts, axis=0)
        return found**self.SHARPNESS


class Model(NamedTuple):
    """Landmarks, the weight of each, the intercept, and the weights of a document's two measures."""

    symbols: np.ndarray
    edges: np.ndarray
    weights: np.ndarray
    intercept: float
    final: np.ndarray


def _distinct(symbols: np.ndarray, edges: np.ndarray, rolling: RollingHash) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct words, where each first occurs, and which of them each word is."""
    hashes = rolling.of_bytes(symbols, edges[:-1], edges[1:])
    return np.unique(hashes, return_index=True, return_inverse=True)


def _pick(symbols: np.ndarray, edges: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen words alone."""
    lengths = edges[which + 1] - edges[which]
    bounds = np.append(0, np.cumsum(lengths))
    return symbols[np.arange(bounds[-1]) + np.repeat(edges[which] - bounds[:-1], lengths)], bounds


def learn(texts: list[str], toxic: np.ndarray, share: float | None = None) -> Model | None:
    """Fit a model to labelled texts; None if either label is missing.

    ``share`` is the share of toxic texts where the model will be used, if it differs.
    """
    toxic = np.asarray(toxic, bool)
    if toxic.all() or not toxic.any():
        return None
    parts, sentences, owners, count = [], [], [], 0
    lengths = []
    for chunk in chunks(pa.array(texts, pa.large_string()), 1 << 30):
        part = terms(chunk)
        parts.append(part.symbols)
        lengths.append(np.diff(part.edges))
        sentences.append(part.sentences + count)
        owners.append(part.texts + chunk.first)
        count += len(part.texts)
    symbols, edges = np.concatenate(parts), np.append(0, np.cumsum(np.concatenate(lengths)))
    sentence, owner = np.concatenate(sentences), np.concatenate(owners)
    if not len(sentence):
        return None
    landmarks = _landmarks(symbols, edges, owner[sentence], toxic, _copies(symbols, edges, owner[sentence], len(toxic)))
    if len(landmarks[1]) == 1:
        return None

    _, firsts, which = _distinct(symbols, edges, RollingHash(11))
    compare = Landmarks(*landmarks)
    values, vectors = np.linalg.eigh(compare.kernel(*landmarks).astype(float))
    useful = values > 1e-4 * values[-1]
    whiten = vectors[:, useful] / np.sqrt(values[useful])
    points = _sentence_sums(compare.kernel(*_pick(symbols, edges, firsts)), *_once(sentence, which), len(owner)) @ whiten

    bad = toxic[owner]
    weights = _separate(points, bad)
    for _ in range(4):
        scores = points @ weights[:-1] + weights[-1]
        worst = np.full(len(toxic), -np.inf)
        np.maximum.at(worst, owner, scores)
        chosen = ~bad | (scores > 0) | (scores == worst[owner])
        weights = _separate(points[chosen], bad[chosen])
    measures = _measures(points @ weights[:-1] + weights[-1], owner, len(toxic))
    final = _logistic(measures, toxic)
    if share:
        final[-1] += np.log(share / (1 - share)) - np.log(toxic.mean() / (1 - toxic.mean()))
    return Model(*landmarks, whiten @ weights[:-1], float(weights[-1]), final)


def _sentence_sums(of_words: np.ndarray, sentence: np.ndarray, which: np.ndarray, sentences: int) -> np.ndarray:
    """Sums of the rows of each sentence's words."""
    found = np.zeros((sentences, of_words.shape[1]), np.float32)
    begins = np.flatnonzero(np.diff(sentence, prepend=-1))
    for low in range(0, len(begins), 4096):
        some = begins[low : low + 4096]
        high = begins[low + 4096] if low + 4096 < len(begins) else len(sentence)
        found[sentence[some]] = np.add.reduceat(of_words[which[some[0] : high]], some - some[0], axis=0)
    return found


def _once(sentence: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a sentence and a word in it without repeats, in order of the sentences."""
    pairs = np.unique((sentence.astype(np.int64) << 32) | which)
    return pairs >> 32, pairs & 0xFFFFFFFF


def _measures(scores: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Each text's worst sentence, levelled off beyond the margin, its share of toxic sentences, and a one."""
    worst = np.full(texts, -1.0)
    np.maximum.at(worst, owner, np.tanh(scores))
    share = np.bincount(owner, scores > 0, texts) / np.maximum(np.bincount(owner, minlength=texts), 1)
    return np.column_stack([worst, np.sqrt(share), np.ones(texts)])


def _copies(symbols: np.ndarray, edges: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Which texts look like copies of an earlier one: their run of three words with the smallest hash is the same."""
    rolling = RollingHash(13)
    runs = rolling.runs(rolling.of_bytes(symbols, edges[:-1], edges[1:]), 3)
    least = np.full(texts, np.iinfo(np.uint64).max, np.uint64)
    inside = text[2:] == text[:-2]
    np.minimum.at(least, text[:-2][inside], runs[inside])
    firsts = np.unique(least, return_index=True)[1]
    copies = least != np.iinfo(np.uint64).max
    copies[firsts] = False
    return copies


def _landmarks(
    symbols: np.ndarray, edges: np.ndarray, text: np.ndarray, toxic: np.ndarray, copies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of words whose share of toxic texts most exceeds that of others.

    Words with a chosen piece don't count for the next, so that an insult with
    many endings gives one landmark, not one for each.  Copies don't count.
    """
    _, firsts, word = _distinct(symbols, edges, RollingHash(11))
    text, word = _once(text, word)
    text, word = text[~copies[text]], word[~copies[text]]
    symbols, edges = _pick(symbols, edges, firsts[word])
    owner = np.repeat(np.arange(len(edges) - 1, dtype=np.int32), np.diff(edges))
    starts, ends = [], []
    for length in PIECES:
        at = np.flatnonzero(owner[length - 1 :] == owner[: len(owner) - length + 1]) if len(owner) >= length else np.zeros(0, int)
        starts, ends = [*starts, at.astype(np.int32)], [*ends, at.astype(np.int32) + length]
    starts, ends = np.concatenate(starts), np.concatenate(ends)
    if not len(starts):
        return symbols[:0], np.zeros(1, int)
    hashes = RollingHash(12).of_bytes(symbols, starts, ends)
    _, firsts, piece = np.unique(hashes, return_index=True, return_inverse=True)

    n = (toxic & ~copies).sum() + 1, (~toxic & ~copies).sum() + 1

    def gaps(piece: np.ndarray, texts: np.ndarray, alive: np.ndarray) -> np.ndarray:
        """By how many standard deviations each piece prefers toxic texts; both arrays are sorted together."""
        begins = np.flatnonzero((np.diff(piece, prepend=-1) != 0) | (np.diff(texts, prepend=-1) != 0))
        held = np.maximum.reduceat(alive, begins)
        bad = np.bincount(piece[begins], held & toxic[texts[begins]], len(firsts))
        good = np.bincount(piece[begins], held & ~toxic[texts[begins]], len(firsts))
        share = (bad + good + 1) / (sum(n) + 2)
        return (bad / n[0] - good / n[1]) / np.sqrt(share * (1 - share) * (1 / n[0] + 1 / n[1]))

    words_of, texts = word[owner[starts]], text[owner[starts]]
    order = np.lexsort((texts, piece))
    first_gaps = gaps(piece[order], texts[order], np.ones(len(order), bool))
    candidates = np.zeros(len(firsts), bool)
    candidates[np.argsort(-first_gaps, kind="stable")[: 20 * LANDMARKS]] = True
    order = order[candidates[piece[order]]]
    piece, texts, words_of = piece[order], texts[order], words_of[order]
    lengths, free, chosen = ends[firsts] - starts[firsts], np.ones(word.max() + 1, bool), []
    while len(chosen) < LANDMARKS:
        gap = gaps(piece, texts, free[words_of])
        best = np.lexsort((-lengths, -gap))[0]
        if gap[best] < (CERTAIN if len(chosen) >= FEWEST else 2):
            break
        chosen.append(best)
        free[words_of[piece == best]] = False
    chosen = firsts[np.array(chosen, int)]
    bounds = np.append(0, np.cumsum(ends[chosen] - starts[chosen]))
    return np.concatenate([symbols[:0], *(symbols[a:b] for a, b in zip(starts[chosen], ends[chosen], strict=True))]), bounds


def _separate(points: np.ndarray, positive: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights and intercept of a linear support vector machine with squared hinge loss.

    Both labels weigh the same.  Newton's method solves for the points that
    break the margin until they stay the same.
    """
    signs = np.where(positive, 1.0, -1.0)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1))
    points = np.column_stack([points, np.ones(len(points))]).astype(float)
    ridge = penalty * np.eye(points.shape[1])
    ridge[-1, -1] = 1e-9
    weights, active = np.zeros(points.shape[1]), np.ones(len(points), bool)
    for _ in range(50):
        held = points[active] * share[active, None]
        target = np.linalg.solve(ridge + held.T @ points[active], held.T @ signs[active])

        def loss(at: np.ndarray) -> float:
            return float(at @ ridge @ at + share @ np.maximum(1 - signs * (points @ at), 0) ** 2)

        step, now = 1.0, loss(weights)
        while step > 1e-4 and loss(weights + step * (target - weights)) > now:
            step /= 2
        weights = weights + step * (target - weights)
        breaks = signs * (points @ weights) < 1
        if (breaks == active).all() or step <= 1e-4:
            break
        active = breaks
    return weights


def _logistic(measures: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Weights that turn measures into log odds, by Newton's method on smoothed labels."""
    n = np.array([(~positive).sum(), positive.sum()])
    wanted = np.where(positive, (n[1] + 1) / (n[1] + 2), 1 / (n[0] + 2))
    weights, ridge = np.zeros(measures.shape[1]), 1e-2 * np.eye(measures.shape[1])
    for _ in range(100):
        chance = _chance(measures @ weights)
        slope = measures.T @ (chance - wanted) + ridge @ weights
        step = np.linalg.solve((measures * (chance * (1 - chance))[:, None]).T @ measures + ridge, slope)
        weights = weights - step * min(1.0, 2.0 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


class Scorer:
    """Scores texts with a model, remembering the parts of words."""

    def __init__(self, model: Model) -> None:
        self.model, self.landmarks, self.rolling = model, Landmarks(model.symbols, model.edges), RollingHash(11)
        self.known, self.parts = np.zeros(0, np.uint64), np.zeros(0)

    def of_words(self, symbols: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What each distinct word adds to its sentence's score, and which of them each word is."""
        hashes, firsts, which = _distinct(symbols, edges, self.rolling)
        at = np.minimum(np.searchsorted(self.known, hashes), max(len(self.known) - 1, 0))
        old = self.known[at] == hashes if len(self.known) else np.zeros(len(hashes), bool)
        parts = np.zeros(len(hashes))
        parts[old] = self.parts[at[old]]
        new = np.flatnonzero(~old)
        for low in range(0, len(new), 8192):
            some = new[low : low + 8192]
            parts[some] = self.landmarks.kernel(*_pick(symbols, edges, firsts[some])) @ self.model.weights
        if len(new):
            if len(self.known) + len(new) > CACHE_WORDS:
                self.known, self.parts = hashes, parts
            else:
                places = np.searchsorted(self.known, hashes[new])
                self.known = np.insert(self.known, places, hashes[new])
                self.parts = np.insert(self.parts, places, parts[new])
        return parts, which

    def of_texts(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        found = []
        for chunk in chunks(texts):
            part = terms(chunk)
            parts, which = self.of_words(part.symbols, part.edges)
            sentence, which = _once(part.sentences, which)
            scores = np.bincount(sentence, parts[which], len(part.texts)) + self.model.intercept
            found.append(_chance(_measures(scores, part.texts, chunk.last - chunk.first) @ self.model.final))
        return np.concatenate(found) if found else np.zeros(0)


def fit(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Model | None:
    """Learn from ``labels`` (doc_id, toxic) of ``documents``.

    ``sample`` documents of either label are picked by a hash of their id; one
    task learns from those with at most ``SAMPLE_BYTES`` bytes.
    Labels other than 0 and 1 are left out.
    """
    labels = labels.selectExpr("cast(doc_id as long) doc_id", "cast(toxic as int) toxic").where("toxic in (0, 1)").distinct()
    chosen = [labels.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for k in (0, 1)]
    texts = documents.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").where(F.octet_length("text") <= SAMPLE_BYTES)
    taken = texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("text", "toxic")
    share = labels.agg(F.avg("toxic")).first()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True)]
        model = learn([text for text, _ in rows], np.array([label == 1 for _, label in rows], bool), share)
        yield pa.record_batch([pa.array([pickle.dumps(model and tuple(model))], pa.binary())], ["model"])

    found = taken.repartition(1).mapInArrow(run, "model binary").first()
    fitted = pickle.loads(found.model) if found else None
    return Model(*fitted) if fitted else None


def score(documents: DataFrame, model: Model | None) -> DataFrame:
    """``documents`` with ``score``, the probability from 0 to 1 that the text is toxic.

    Null and empty texts get the score of a text without words.  Without a
    model all scores are 0.  Repeated rows get the same score; a column named
    ``score`` is replaced.
    """
    documents = documents.drop("score")
    if model is None:
        return documents.withColumn("score", F.lit(0.0))
    sent = documents.sparkSession.sparkContext.broadcast(model)
    schema = StructType([*documents.schema.fields, StructField("score", DoubleType())])
    place = documents.columns.index(next(c for c in documents.columns if c.lower() == "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(sent.value)
        for batch in batches:
            scores = pa.array(scorer.of_texts(batch.column(place)), pa.float64())
            yield pa.record_batch([*batch.columns, scores], [*batch.schema.names, "score"])

    return documents.mapInArrow(run, schema)
