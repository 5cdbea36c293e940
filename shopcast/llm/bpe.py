"""Byte-pair encoding by dynamic programming over a word's prefixes.

The encoding of a prefix ends with exactly one token, so it is enough to store
that token for every prefix and to follow them back from the end.  A token fits
at the end of a prefix if it follows the last token of the shorter prefix
without any merge across the border.
"""

from __future__ import annotations

import json
import struct
import unicodedata
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Stands for the vocabulary's word-end mark while a word is matched; no byte maps to it.
END = ""
#: Python splits texts at these as well, though they are no white space in Unicode.
SEPARATORS = frozenset("\x1c\x1d\x1e\x1f")
CACHED = 400_000
OUT_BYTES = 4 << 20


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others follow from U+0100.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordEncoder:
    """Encodes and decodes texts with a byte-level vocabulary that marks word ends."""

    def __init__(self, definition: str) -> None:
        parts = json.loads(definition)
        model, mark = parts["model"], parts["model"]["end_of_word_suffix"]
        self.specials = {token["content"]: token["id"] for token in parts["added_tokens"]}
        self.names = {i: name for name, i in model["vocab"].items()}
        ids = {name.removesuffix(mark) + END if name.endswith(mark) else name: i for name, i in model["vocab"].items()}
        self.rank = {}
        self.halves = {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair = model["vocab"][left], model["vocab"][right]
            self.rank[pair] = rank
            self.halves[model["vocab"][left + right]] = (*pair, rank)
        self.automaton = ahocorasick.Automaton()
        for name, i in ids.items():
            self.automaton.add_word(name, (len(name), i))
        self.automaton.make_automaton()
        self.bytes = dict(enumerate(byte_symbols()))
        split = parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")
        self.pieces = regex.compile(split).findall
        self.white = regex.compile(r"\p{White_Space}+")
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")")
        self.joins: dict[tuple[int, int], bool] = {}
        self.known: dict[str, tuple[bytes, str]] = {}
        self.runs: dict[str, tuple[bytes, str]] = {}
        self.ends: dict[int, list[tuple[int, int]]] = {}
        self.begins: dict[int, list[tuple[int, int]]] = {}

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The symbols that stood at one edge while merges built the token, and the merge that ended each."""
        found, until = [(token, len(self.rank))], token
        while until in self.halves:
            *halves, rank = self.halves[until]
            until = halves[side]
            found.append((until, rank))
        return found

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the joint text of two tokens gives these two again.

        A merge across the border happens if its rank comes before the merges
        that would have used up its two symbols; of equal ranks the left is first.
        """
        if (known := self.joins.get((left, right))) is not None:
            return known
        if left not in self.ends:
            self.ends[left] = self.edge(left, 1)
        if right not in self.begins:
            self.begins[right] = self.edge(right, 0)
        rank = self.rank.get
        fits = True
        for a, a_ends in self.ends[left]:
            for b, b_ends in self.begins[right]:
                if (r := rank((a, b))) is not None and r < a_ends and r <= b_ends:
                    fits = False
        self.joins[left, right] = fits
        return fits

    def encode_word(self, word: str) -> list[int]:
        """Token ids of a word written in byte symbols."""
        text = word + END
        last = [-1] * (len(text) + 1)
        sizes = [0] * (len(text) + 1)
        compatible = self.compatible
        for end, (size, token) in self.automaton.iter(text):
            end += 1
            if last[end] < 0 and ((start := end - size) == 0 or last[start] >= 0 and compatible(last[start], token)):
                last[end], sizes[end] = token, size
        ids, end = [], len(text)
        while end:
            ids.append(last[end])
            end -= sizes[end]
        return ids[::-1]

    def piece(self, piece: str) -> tuple[bytes, str]:
        """Ids as little-endian integers, and token names joined by spaces, of one word."""
        if (known := self.known.get(piece)) is None:
            if len(self.known) >= CACHED:
                self.known.clear()
            word = piece if piece.isascii() and piece.isprintable() else piece.encode().decode("latin-1").translate(self.bytes)
            ids = self.encode_word(word)
            known = self.known[piece] = struct.pack(f"<{len(ids)}I", *ids), " ".join(map(self.names.__getitem__, ids))
        return known

    def run(self, run: str) -> tuple[bytes, str]:
        """The same for a run without white space."""
        if len(self.runs) >= CACHED:
            self.runs.clear()
        found = [self.piece(piece) for piece in self.pieces(lower(unicodedata.normalize("NFC", run)))]
        known = self.runs[run] = b"".join(a for a, _ in found), " ".join(b for _, b in found)
        return known

    def encode(self, text: str) -> tuple[bytes, str]:
        """Ids of a text as little-endian unsigned 32-bit integers, and the text decoded from them."""
        ids, decoded = [], []
        for i, part in enumerate(self.special.split(text) if "<|" in text else (text,)):
            if i % 2:
                ids.append(struct.pack("<I", self.specials[part]))
                decoded.append(part)
                continue
            known = self.runs.get
            for run in part.split() if SEPARATORS.isdisjoint(part) else self.white.split(part):
                a, b = known(run) or self.run(run)
                if a:
                    ids.append(a)
                    decoded.append(b)
        return b"".join(ids), " ".join(decoded)


def lower(text: str) -> str:
    """Lower case character by character, without the special form of a final sigma."""
    return text.lower() if "Σ" not in text else "".join(c.lower() for c in text)


def encode_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Encode each text with the vocabulary file ``tokenizer`` and decode it again.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit
    integers) and ``decoded``.  Null texts count as empty and have no tokens.
    The file is read where the job starts and sent along with its tasks.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(definition.value)
        for batch in batches:
            done, size, first = [], 0, 0
            for i, text in enumerate(batch["text"]):
                done.append(encoder.encode(text.as_py() or ""))
                size += len(done[-1][0]) + len(done[-1][1])
                if size >= OUT_BYTES or i == len(batch) - 1:
                    ids = [ids for ids, _ in done]
                    yield pa.record_batch(
                        [
                            batch["doc_id"].slice(first, len(done)),
                            pa.array([len(x) // 4 for x in ids], pa.int64()),
                            pa.array(ids, pa.binary()),
                            pa.array([text for _, text in done], pa.string()),
                        ],
                        ["doc_id", "n_tokens", "ids", "decoded"],
                    )
                    done, size, first = [], 0, i + 1

    rows = documents.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    return rows.mapInArrow(encode, "doc_id long, n_tokens long, ids binary, decoded string")
