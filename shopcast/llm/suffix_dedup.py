"""Remove repeated strings of bytes by suffix arrays, keeping the first copy.

Every string of ``length`` bytes chooses a short run inside it, its minimizer.
Equal strings choose equal runs, so strings meet by grouping on the run.  A
*stretch* is the piece of text whose strings chose one run.  Within a group
the distinct stretches get a suffix array, and the previous and next suffixes
of earlier documents give each position's longest previous factor: the longest
string that also starts in an earlier document.

Only the first document that holds a stretch is told anything about it.  In
every other one the whole stretch occurs earlier, so it goes without a message,
and thousands of copies of one page cost one row each at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopcast.llm.sketch import build_sketch
from shopcast.llm.tables import KEY, KEYED, attach, text_bytes
from shopcast.llm.text import RollingHash, chunks, covered, minima, mix, rows_of, windows_inside

#: At most this many strings choose one run, so a long integer can mark them.
MOST_STRINGS = 31
HELD_ROWS = 1 << 20


def suffix_order(texts: list[bytes], groups: np.ndarray, least: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes of ``least`` bytes or more in order of group and bytes.

    Returns each one's text, its start and the prefix it shares with the one
    before; suffixes end with their text, and groups share nothing.
    """
    lengths = np.array([len(t) for t in texts], np.int64)
    offsets = np.append(0, np.cumsum(lengths))
    width = int(lengths.max(initial=1))
    data = np.frombuffer(b"".join(texts) + bytes(width), np.uint8)
    counts = np.maximum(lengths - least + 1, 0)
    text = np.repeat(np.arange(len(texts)), counts)
    start = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    left = lengths[text] - start
    rows = np.lib.stride_tricks.sliding_window_view(data, width)[offsets[text] + start].copy()
    rows[np.arange(width) >= left[:, None]] = 0
    keys = np.hstack([groups[text].astype(">u8").view(np.uint8).reshape(-1, 8), rows])
    order = np.argsort(keys.view(f"S{width + 8}").ravel(), kind="stable")
    text, start, rows, left = text[order], start[order], rows[order], left[order]
    common = np.zeros(len(order), np.int64)
    differ = rows[1:] != rows[:-1]
    same = np.where(differ.any(1), differ.argmax(1), width)
    common[1:] = np.where(groups[text[1:]] == groups[text[:-1]], np.minimum(same, np.minimum(left[1:], left[:-1])), 0)
    return text, start, common


def longest_previous_factors(owner: np.ndarray, common: np.ndarray) -> np.ndarray:
    """For each suffix in sorted order, the longest prefix it shares with one of a smaller owner.

    The nearest smaller owners before and after it in suffix order share the
    longest prefixes, as common prefixes only shrink with distance.
    """
    before = _with_previous_smaller(owner, common)
    after = _with_previous_smaller(owner[::-1], np.append(common[1:], 0)[::-1])
    return np.maximum(before, after[::-1])


def _with_previous_smaller(owner: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The prefix each suffix shares with the nearest one before it that has a smaller owner.

    All suffixes step back at once.  One that meets no smaller owner takes over
    the place that the met one has reached, so few rounds are needed.
    """
    owner = np.append(np.int64(-1) if not len(owner) else owner.min() - 1, owner)
    at = np.maximum(np.arange(len(owner)) - 1, 0)
    shared = np.append(0, common)
    active = np.arange(1, len(owner))
    while len(active := active[owner[at[active]] >= owner[active]]):
        met = at[active]
        shared[active] = np.minimum(shared[active], shared[met])
        at[active] = at[met]
    return shared[1:]


def repeated_strings(stretches: list[bytes], groups: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """For each stretch, a bit for every string that one of its group with a smaller owner holds."""
    text, start, common = suffix_order(stretches, groups, length)
    found = longest_previous_factors(owners[text], common) >= length
    marks = np.zeros(len(stretches), np.int64)
    np.bitwise_or.at(marks, text[found], np.int64(1) << start[found])
    return marks


def remove_repeated_strings(documents: DataFrame, length: int = 50, whole_characters: bool = False) -> DataFrame:
    """Drop each byte covered by a ``length``-byte string that also starts in an earlier document.

    Earlier means a smaller ``doc_id``.  Strings are judged on the input, and
    matches never cross documents.  Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed runs), ``kept`` (the other bytes) and
    ``rest``, all other columns of the row.  With ``whole_characters`` a
    character stays unless all its bytes go, so ``kept`` is valid text.

    Null texts count as empty.  A null id comes before all others.  Rows that
    repeat in full keep the same bytes; rows that share an id but not the text
    are ordered by a hash of the text.
    """
    run = max(1, length * 2 // 5, length - MOST_STRINGS + 1)
    rolling = RollingHash(3)

    def parts(texts: pa.Array):
        """Chunks with their run hashes, the strings' starts and the run each chose."""
        for chunk in chunks(texts):
            runs = rolling.runs(rolling.table[chunk.data], run)
            strings = windows_inside(chunk.offsets, length)
            yield chunk, runs, strings, minima(runs, length - run + 1)[strings]

    def chosen_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for _, runs, _, chosen in parts(batch["text"]):
                yield runs[chosen[np.flatnonzero(np.diff(chosen, prepend=-1))]]

    rest = F.struct(*[c for c in documents.columns if c not in ("doc_id", "text")], F.lit(True).alias("_row"))
    texts = documents.select(*map(F.expr, KEYED), rest.alias("rest"))
    sketch = build_sketch(texts.select("text"), chosen_runs, text_bytes(texts) // 15)

    def stretches(texts: pa.Array):
        """Chunks with the spans, runs and hashes of stretches whose run may be repeated."""
        for chunk, runs, strings, chosen in parts(texts):
            firsts = np.flatnonzero(np.diff(chosen, prepend=-1))
            counts = np.diff(np.append(firsts, len(chosen)))
            repeated = sketch.repeated(runs[chosen[firsts]])
            firsts, counts = firsts[repeated], counts[repeated]
            starts = strings[firsts]
            ends = starts + counts + length - 1
            row = np.searchsorted(chunk.offsets, starts, "right") - 1
            yield chunk, row, starts, ends, runs[chosen[firsts]], rolling.of_bytes(chunk.data, starts, ends)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stretches whose run may be repeated; of equal ones in a few batches only the earliest."""
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for chunk, row, _, _, runs, hashes in stretches(batch["text"]):
                key = batch.select(list(KEY)).slice(chunk.first, chunk.last - chunk.first).take(pa.array(row))
                # Half of a run's hash is enough to bring equal runs together.
                columns = [pa.array((runs >> np.uint64(32)).view(np.int64).astype(np.int32)), pa.array(hashes.view(np.int64)), *key.columns]
                held.append(pa.record_batch(columns, ["run", "stretch", *KEY]))
                if sum(map(len, held)) > HELD_ROWS:
                    yield from earliest(held)
                    held = []
        if held:
            yield from earliest(held)

    def earliest(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).combine_chunks()
        known = pc.is_valid(table["doc_id"]).to_numpy()
        stretch = table["stretch"].to_numpy()
        order = np.lexsort((table["text_hash"].to_numpy(), pc.fill_null(table["doc_id"], 0).to_numpy(), known, stretch))
        firsts = order[np.flatnonzero(np.append(True, np.diff(stretch[order]) != 0)[: len(order)])]
        yield from table.take(pa.array(np.sort(firsts))).to_batches()

    owners = (
        texts.mapInArrow(candidates, "run int, stretch long, doc_id long, text_hash int")
        .repartition("run")
        .groupBy("run", "stretch")
        .agg(F.min(F.struct(*KEY)).alias("owner"))
        .select("run", "stretch", "owner.*", F.count("*").over(Window.partitionBy("run")).alias("n"))
    )

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes of the stretches that are asked for."""
        for batch in batches:
            asked_for = batch.filter(pc.is_valid(batch["asked"]))
            for chunk, row, starts, ends, runs, hashes in stretches(asked_for["text"]):
                rows = asked_for.slice(chunk.first, chunk.last - chunk.first)
                asked, salt = _salted(rows["asked"], rows["asked"].flatten())
                _, firsts = np.unique(own := hashes ^ salt[row], return_index=True)
                firsts = firsts[np.isin(own[firsts], asked)]
                row, starts, sizes = row[firsts], starts[firsts], (ends - starts)[firsts]
                offsets = np.append(0, np.cumsum(sizes))
                places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
                piece = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(chunk.data[places])]
                yield pa.record_batch(
                    [
                        pa.array((runs[firsts] >> np.uint64(32)).view(np.int64).astype(np.int32)),
                        pa.array(hashes[firsts].view(np.int64)),
                        pa.Array.from_buffers(pa.binary(), len(row), piece),
                        *rows.select(list(KEY)).take(pa.array(row)).columns,
                    ],
                    ["run", "stretch", "piece", *KEY],
                )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by run; only whole groups are judged."""
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            runs = table["run"].to_numpy()
            whole = int(np.searchsorted(runs, runs[-1])) if len(runs) else 0
            rest = table.slice(whole)
            yield from judged(table.slice(0, whole))
        if rest is not None:
            yield from judged(rest)

    def judged(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if not len(table):
            return
        groups = np.cumsum(np.diff(table["run"].to_numpy().astype(np.int64), prepend=0) != 0)
        ids, texts = pc.fill_null(table["doc_id"], 0).to_numpy(), table["text_hash"].to_numpy()
        owners = np.cumsum((np.diff(ids, prepend=0) != 0) | (np.diff(texts, prepend=0) != 0))
        marks = repeated_strings(table["piece"].to_pylist(), groups, owners, length)
        table = table.select([*KEY, "stretch"]).append_column("marks", pa.array(marks))
        yield from table.filter(pa.array(marks != 0)).to_batches()

    asked = owners.where("n > 1").groupBy(*KEY).agg(F.collect_list("stretch").alias("asked"))
    marked = (
        attach(texts, asked)
        .mapInArrow(pieces, "run int, stretch long, piece binary, doc_id long, text_hash int")
        .repartition("run")
        .sortWithinPartitions("run", *KEY)
        .mapInArrow(judge, "doc_id long, text_hash int, stretch long, marks long")
    )
    notes = (
        owners.select(*KEY, F.col("stretch").alias("own"), F.lit(None).cast("struct<stretch:long,marks:long>").alias("mark"))
        .union(marked.select(*KEY, F.lit(None).cast("long"), F.struct("stretch", "marks")))
        .groupBy(*KEY)
        .agg(F.collect_list("own").alias("own"), F.collect_list("mark").alias("marks"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, row, starts, ends, _, hashes in stretches(batch["text"]):
                n = chunk.last - chunk.first
                own, marked = batch["own"].slice(chunk.first, n), batch["marks"].slice(chunk.first, n)
                owned, salt = _salted(own, own.flatten())
                notes = marked.flatten()
                names, _ = _salted(marked, pc.struct_field(notes, "stretch"))
                order = np.argsort(names)
                names, marks = names[order], np.asarray(pc.struct_field(notes, "marks"))[order]
                hashes = hashes ^ salt[row]
                bits = np.where(np.isin(hashes, owned), 0, -1)
                if len(names):
                    at = np.minimum(np.searchsorted(names, hashes), len(names) - 1)
                    bits = np.where(names[at] == hashes, marks[at], bits)
                strings = starts[:, None] + np.arange(MOST_STRINGS)
                gone = (bits[:, None] >> np.arange(MOST_STRINGS) & 1 == 1) & (strings + length <= ends[:, None])
                removed = covered(len(chunk.data), strings[gone], length)
                if whole_characters and len(removed):
                    begins = np.flatnonzero((chunk.data & 0xC0) != 0x80)
                    removed = np.repeat(np.logical_and.reduceat(removed, begins), np.diff(np.append(begins, len(removed))))
                kept = np.append(0, np.cumsum(~removed))[chunk.offsets]
                opens = removed.copy()
                opens[1:] &= ~removed[:-1]
                edges = chunk.offsets[chunk.offsets < len(removed)]
                opens[edges] = removed[edges]
                sizes = np.diff(chunk.offsets)
                pieces = [None, pa.py_buffer(kept.astype(np.int32)), pa.py_buffer(chunk.data[~removed])]
                yield pa.record_batch(
                    [
                        batch["doc_id"].slice(chunk.first, n),
                        pa.array(sizes),
                        pa.array(sizes - np.diff(kept)),
                        pa.array(np.diff(np.append(0, np.cumsum(opens))[chunk.offsets])),
                        pa.Array.from_buffers(pa.binary(), n, pieces),
                        batch["rest"].slice(chunk.first, n),
                    ],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "rest"],
                )

    columns = f"doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, rest {texts.schema['rest'].dataType.simpleString()}"
    return attach(texts, notes).mapInArrow(cut, columns)


def _salted(lists: pa.Array, hashes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes from lists, each joined with a salt of its row, and the salts."""
    salt = mix(np.arange(len(lists), dtype=np.uint64))
    sizes = np.asarray(pc.fill_null(lists.value_lengths(), 0))
    return np.asarray(hashes).view(np.uint64) ^ np.repeat(salt, sizes), salt
