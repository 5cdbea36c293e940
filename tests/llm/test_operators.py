"""Text operators against plain versions that look at every row and every word."""

import os
import re
from collections import Counter, defaultdict
from importlib.resources import files
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopcast.llm import (
    bpe, decontamination, license_scan, quality, replies, set_join, sharding, suffix_dedup, warc, window_dedup,
)
from shopcast.llm.license_texts import TEXTS

from .conftest import split

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_repeated_windows_lose_later_copies(documents, rows):
    seen, want = set(), {}
    for doc, text in rows:
        words, gone = split(text), set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        want[doc] = len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)
    got = window_dedup.remove_repeated_windows(documents).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == want


def test_repeated_strings_lose_later_copies(documents, rows):
    seen, want = set(), {}
    for doc, text in rows:
        data = (text or "").encode()
        gone, strings = bytearray(len(data)), [data[i : i + 50] for i in range(len(data) - 49)]
        for i, string in enumerate(strings):
            if string in seen:
                gone[i : i + 50] = b"\1" * 50
        seen.update(strings)
        want[doc] = len(data), sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(data, gone, strict=True) if not g)
    got = suffix_dedup.remove_repeated_strings(documents).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want


def test_longest_previous_factors_by_comparison():
    texts, owner = [b"banana", b"ananas", b"nab"], np.array([0, 1, 2])
    text, start, common = suffix_dedup.suffix_order(texts, np.zeros(3, int))
    found = suffix_dedup.longest_previous_factors(owner[text], common)
    for t, s, length in zip(text, start, found, strict=True):
        suffix = texts[t][s:]
        assert length == max([0, *(n for n in range(1, len(suffix) + 1) if any(suffix[:n] in x for x in texts[:t]))])


def test_near_duplicates_by_all_pairs(documents, rows):
    sets = {}
    for doc, text in rows:
        words = split(text, lower=True)
        sets[doc] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    component = {doc: doc for doc in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = {doc: low if c == high else c for doc, c in component.items()}
    got = set_join.near_duplicates(documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {d: (len(sets[d]), component[d]) for d in sets}


@pytest.mark.parametrize("size", [6, 7, 20, 61, 400])
def test_similar_sets_share_a_signature(size):
    random, signatures = np.random.default_rng(size), set_join.Signatures(0.85)
    sign = lambda x: {*signatures.of(x, np.append(np.uint64(0), np.cumsum(set_join.mix(x)))).tolist()}
    for _ in range(200):
        values = random.integers(0, 1 << 63, size + size // 2, np.uint64) * np.uint64(2)
        cut = int(size * 0.15)
        a, b = np.sort(values[:size]), np.sort(values[random.integers(0, cut + 1) : size])
        if len(a) != len(b):
            assert sign(a) & sign(b)


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="needs the vocabulary file")
def test_encoding_equals_the_tokenizers_library(documents, rows):
    library = Tokenizer.from_file(VOCABULARY)
    extra = "<|startoftext|>It's 1st\x1c DON'T<|endoftext|> </w> ΑΣ ½"
    encoder = bpe.WordEncoder(open(VOCABULARY, encoding="utf-8").read())
    assert np.frombuffer(encoder.encode(extra)[0], "<u4").tolist() == library.encode(extra, add_special_tokens=False).ids
    got = {r.doc_id: r for r in bpe.encode_documents(documents, VOCABULARY).collect()}
    for doc, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[doc].ids, "<u4").tolist() == ids
        assert got[doc].decoded == library.decode(ids, skip_special_tokens=False)


def test_items_in_long_documents_are_found(spark, rows, documents):
    long_id = max(rows, key=lambda r: len((r[1] or "").split()))[0]
    long, short = dict(rows)[long_id], dict(rows)[3]
    items = [(1, ", ".join(long.split()[4000:4040])), (2, " ".join(short.split()[:12]) + ", new words at its end"), (3, "a b"), (4, None)]
    items.append((5, " ".join(short.split()[10:40]) + " end"))
    got = decontamination.find_test_items(documents, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(long_id, 1), (3, 5)}


def test_archives_return_every_page(spark, scratch_dir):
    page = "<p>é</p>" * 200
    pages = [(1, "http://a/ b\r\nX: y", page), (2, None, page), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (None, "u", page)]
    folder = f"{scratch_dir}/archives"
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    got = {r.page_id: r for r in warc.read_records(index, folder).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {1: 2, 2: None, 3: None, 4: None, 5: None, None: 2}
    assert bytes(got[2].payload).decode() == page and got[1].payload is None and got[1].payload_bytes == len(page.encode())
    assert bytes(got[5].payload) == b""
    assert warc.read_records(index.where("page_id = 3"), folder).count() == 1


def test_shards_are_even_and_keep_equal_texts_together(documents, rows):
    got = sharding.assign_shards(documents, shards=4).collect()
    loads, slots, places = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        loads[r.shard] += r.size
        slots[r.shard].append(r.slot)
        places[dict(rows)[r.doc_id] or ""].add(r.shard)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values()) and len(got) == len(rows)
    assert all(len(x) == 1 for x in places.values())
    biggest = max(Counter({t: len((t or "").encode()) + 1 for _, t in rows}).values())
    assert max(loads.values()) - min(loads[s] for s in range(4)) <= biggest


def test_licences_named_and_quoted(spark):
    text = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense"
    rows = [(1, "x Under the MIT License; under the mit license"), (2, text), (3, "CC-BY-NC!"), (4, None), (5, "the of and")]
    got = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].labels) == (2, 1, 5, "mit")
    assert (got[2].n_base, got[2].base_labels, got[2].labels) == (0, "", "mit") and 0.6 < got[2].score < 1
    assert (got[3].labels, got[4].labels, got[5].score) == ("cc-by-nc", "", 0.0)


def test_licences_by_later_parts_and_the_best_notice(spark):
    licensed = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    texts = {name: (files("shopcast.llm") / "licenses" / f"{name}.txt").read_text() for name in TEXTS}
    rows = {
        licensed.format("-ShareAlike"): "cc-by-sa", licensed.format(""): "cc-by", licensed.format("-NonCommercial"): "cc-by-nc",
        texts["MIT"][-520:]: "mit", texts["BSD"][-700:]: "bsd", texts["Apache-2.0"][5000:7000]: "apache-2", texts["ISC"]: "isc",
        texts["MPL-2.0"][6000:9000]: "mpl", "licensed under the GNU Lesser General Public License": "lgpl",
        texts["MIT"]: "mit", texts["GPL-3"][9000:14000]: "gpl",
    }
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in license_scan.scan_licenses(table).collect()}
    assert got == dict(enumerate(rows.values()))


def test_quality_measures_by_counting(documents, rows):
    got = {r.doc_id: r for r in quality.judge(documents).collect()}
    for doc, text in rows:
        words, lines = split(text), [x for x in (text or "").split("\n") if split(x)]
        counts, repeated = Counter(zip(words, words[1:], words[2:])), set()
        for i in range(len(words) - 2):
            repeated |= {i, i + 1, i + 2} if counts[tuple(words[i : i + 3])] > 1 else set()
        r = got[doc]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len({*lines}), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (r.kept and r.base_failed)


def test_noise_goes_and_clean_text_stays(spark):
    """All texts are made up for the test; in the noisy ones, symbols were stuck to words on purpose."""
    draw = np.random.default_rng(5)
    prose = lambda: [f"w{w}" for w in np.minimum(draw.zipf(1.3, 200), 3000)]
    clean = [" ".join(prose()) for _ in range(300)]
    stuck = lambda i: draw.choice(["***", "&&&", "%%%"]) + str(draw.integers(1000) * 100 + i)
    noisy = [" ".join(w + stuck(i) * (draw.random() < 0.7) for w in prose()) for i in range(15)]
    texts = [*clean, *clean[:5] * 30, *noisy]
    table = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    rejected = {r.doc_id for r in quality.judge(table).where("not kept").collect()}
    assert rejected == {*range(len(texts) - len(noisy), len(texts))}


def test_word_model_prefers_text_like_its_corpus(spark):
    """Held-out text in the corpus's word order is likelier than the same words shuffled."""
    draw = np.random.default_rng(3)
    step = lambda w: (w * 7 + draw.integers(0, 3)) % 50
    def chain(n):
        out = [int(draw.integers(0, 50))]
        while len(out) < n:
            out.append(int(step(out[-1])))
        return out
    corpus = [(i, " ".join(f"w{w}" for w in chain(200))) for i in range(60)]
    model = quality.train(spark.createDataFrame(corpus, "doc_id long, text string"))
    import pyarrow as pa

    def score(words):
        ((_, found, hashes),) = quality._hashed(pa.array([" ".join(f"w{w}" for w in words)]))
        return quality.log_probabilities(model, hashes, found.offsets).mean()

    held = chain(400)
    assert score(held) > score(draw.permutation(held)) + 0.5


def test_rare_languages_keep_their_common_words(spark):
    """A language with a thousandth of the text; all words are made up for the test."""
    draw = np.random.default_rng(8)
    big = [(i, " ".join(f"w{w}" for w in draw.integers(0, 20_000, 5000)), "en") for i in range(400)]
    rare = [(1000 + i, " ".join(f"r{w}" for w in draw.integers(0, 50, 500)), None) for i in range(4)]
    model = quality.train(spark.createDataFrame(big + rare, "doc_id long, text string, lang string"))
    import pyarrow as pa

    ((_, _, hashes),) = quality._hashed(pa.array([" ".join(f"r{w}" for w in range(50))]))
    assert (quality._places(model["words"], hashes) != quality.RARE).all()
    ((_, _, hashes),) = quality._hashed(pa.array(["r99 w20001"]))
    assert (quality._places(model["words"], hashes) == quality.RARE).all()


def test_replies_follow_quotations(spark):
    """The messages are made up for the test."""
    rows = [
        (1, 0, "user", "How are you?\nFine day."), (1, 1, "assistant", "> how  are you?\nWell."), (1, 2, "user", "New thread"),
        (1, 3, "user", ">> How are you?\n> Well.\nGood."), (1, 4, "user", "> New thread\nYes"), (2, 0, "user", "> Well.\nNo source"),
        (None, 1, "user", "x"), (2, 1, None, None), (2, 1, None, None),
    ]
    got = replies.link_replies(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    found = {(r.conv_id, r.turn): (r.thread, r.depth, r.reply_to, r.content) for r in got}
    assert len(got) == len(rows)
    assert found[1, 1] == (0, 1, 0, "Well.") and found[1, 3] == (0, 2, 1, "Good.") and found[1, 4] == (2, 1, 2, "Yes")
    assert found[2, 0] == (0, 0, None, "No source") and found[2, 1] == (1, 0, None, "")


def test_every_earlier_author_of_a_quoted_line_counts(spark):
    """The messages are made up for the test."""
    rows = [
        (1, 0, "Yes.\nSure."), (1, 1, "Blue is best."), (1, 2, "Yes.\nSure.\nBlue it is."), (1, 3, "No."),
        (1, 4, "> Yes.\n> Sure.\n> Blue it is.\nGood."), (1, 5, "> yes.\nFine."), (1, 6, "Yes."), (1, 7, "> Yes.\nOk."),
        (2, 0, "Thanks.\nThe only one."), *((2, i, "Thanks.") for i in range(1, 3000)), (2, 3000, "> Thanks.\n> The only one."), (2, 3001, "> Thanks."),
    ]
    got = replies.link_replies(spark.createDataFrame([(c, t, "user", x) for c, t, x in rows], "conv_id long, turn long, role string, text string"))
    found = {(r.conv_id, r.turn): r.reply_to for r in got.where("reply_to is not null").collect()}
    assert found == {(1, 4): 2, (1, 5): 2, (1, 7): 6, (2, 3000): 0, (2, 3001): 2999}


OPERATORS = {
    "windows": window_dedup.remove_repeated_windows,
    "strings": suffix_dedup.remove_repeated_strings,
    "near duplicates": set_join.near_duplicates,
    "shards": sharding.assign_shards,
    "licences": license_scan.scan_licenses,
    "quality": quality.judge,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(odd, nothing, name):
    assert len(OPERATORS[name](odd).collect()) == 7
    assert OPERATORS[name](nothing).collect() == []
