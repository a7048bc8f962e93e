"""Source divergence, filter interactions and cut token streams against plain-Python versions on texts made up here."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from skytally.llm import filter_audit, term_divergence, text_tries, token_stream
from skytally.llm.filter_audit import failed_filters, filter_interactions
from skytally.llm.term_divergence import source_divergence
from skytally.llm.text_tries import mark_copies
from skytally.llm.token_stream import cut_token_stream, last_sequences

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TERMS = ["a", "Of", "letters", "exactly8", "eightlet", "nineletts", "sixteenletterabc", "seventeenletterab", "été", "ÉTÉ", "naïveté", "x" * 40, "x" * 41, "日本語のとても長いことば", "A1B2", "ab" * 4]


def corpus(seed: int, n: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = rng.choices(TERMS + [f"w{chr(97 + k)}" for k in range(20)], k=rng.choice([0, 1, 5, 30, 300]))
        rows.append((i, rng.choice([" ", "\n", " - "]).join(words), rng.choice(["en", "fr", None]), rng.choice(["a", "b", "c", None])))
    return rows


def expected_divergence(rows, fewest, top):
    count, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        groups.add((lang or "", source or ""))
        count[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= fewest]
        sources = [s for k, s in groups if k == lang]

        def share(counter):
            total = sum(counter[t] for t in kept)
            return {t: 1 + 10**9 * (counter[t] + 5) // (total + 5 * len(kept)) for t in kept}

        mine, whole = share(count[lang, source]), share(sum((count[lang, s] for s in sources), Counter()))
        pairs = []
        for other in sources:
            if other != source:
                theirs = share(count[lang, other])
                pairs.append((other, sum(abs(mine[t] - theirs[t]) for t in kept)))
        telling = [(t, mine[t] - whole[t]) for t in kept if count[lang, source][t] and mine[t] > whole[t]]
        for part, items, most in (("pair", pairs, None), ("term", telling, top)):
            ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
            out += [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize("fewest", [3, 10_000])
def test_source_divergence_matches_brute_force(spark, fewest):
    rows = corpus(3, 150)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3)
    found = source_divergence(docs, fewest_docs=fewest, top=4)
    assert sorted(map(tuple, found.collect())) == expected_divergence(rows, fewest, 4)


def test_terms_of_a_long_text_count_one_document(monkeypatch):
    monkeypatch.setattr(term_divergence, "_BLOCK_BYTES", 64)
    text = " ".join(TERMS * 9).lower().encode()
    terms, n = term_divergence._long_text_terms(np.frombuffer(text, np.uint8))
    assert dict(zip(terms, n)) == Counter(t.encode() for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.decode()))


def test_shares_stay_exact_for_large_counts():
    counts = np.array([0, 7, 10**13, 5 * 10**13], np.int64)
    total, terms = int(counts.sum()), 10**6
    expected = [1 + 10**9 * (int(c) + 5) // (total + 5 * terms) for c in counts]
    assert term_divergence.shares(counts, total, terms).tolist() == expected


def expected_interactions(rows, labels):
    first = {}
    for i, text, _ in rows:
        first[text or ""] = min(first.get(text or "", i), i)
    table = defaultdict(list)
    for i, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = "".join(
            name for name, failed in zip("ABCDE", (
                len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                re.search("[#$%&*|]", text), first[text] < i,
            )) if failed
        )
        table[lang or ""].append((fails, *labels.get(i, (0, 0))))
    out, removed_by = {}, Counter()
    for part, docs in table.items():
        for order in map("".join, permutations("ABCDE")):
            for step, name in enumerate(order, 1):
                left = [d for d in docs if not set(d[0]) & set(order[: step - 1])]
                gone = [d for d in left if name in d[0]]
                removed_by[part, name] += len(gone)
                out[part, order, step] = (
                    len(left) - len(gone), len(gone), sum(name in d[0] for d in docs) - len(gone), sum(d[0] == name for d in docs),
                    sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone),
                )
    return {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_filter_interactions_match_brute_force(spark):
    rng = random.Random(8)
    texts = [None, "", "One | two", "word " * 250, " ".join(f"w{i}" for i in range(220)), " ".join(f"W{i}" for i in range(220)), "a b\x1cc\x85 d" * 60, "é" * 300]
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", None])) for i in range(200)]
    labels = {i: (rng.randint(0, 1), rng.randint(0, 1)) for i in range(0, 200, 3)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5)
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    found = filter_interactions(failed_filters(docs), marks).collect()
    columns = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r[c] for c in columns) for r in found} == expected_interactions(rows, labels)


def test_copies_among_texts_with_long_common_openings(spark, monkeypatch):
    monkeypatch.setattr(text_tries, "SMALLEST_SHARE", 500)
    rng = random.Random(1)
    texts = ["x", "xy", "same opening " * 20, ""] + ["same opening " * 20 + "".join(rng.choices("ab", k=rng.randint(0, 6))) for _ in range(80)]
    rows = [(i, rng.choice(texts), i) for i in range(300)] + [(7, "twice", 0), (7, "twice", 1)]
    least = {}
    for i, text, _ in rows:
        least[text] = min(i, least.get(text, i))
    frame = spark.createDataFrame(rows, "doc_id long, text string, row int").repartition(4)
    prefixes = {r["prefix"] for r in text_tries.with_adaptive_prefix(frame).select("prefix").distinct().collect()}
    assert max(map(len, prefixes)) > 200
    found = [(r["doc_id"], r["row"], r["is_copy"]) for r in mark_copies(frame).collect()]
    assert sorted(found) == sorted((i, row, least[text] < i) for i, text, row in rows)


def test_small_tries_find_the_same_copies(monkeypatch):
    monkeypatch.setattr(text_tries, "_TRIE_BYTES", 10)
    texts = sorted(["aaaa1", "aaaa2", "aaaa1", "bbbb1", "bbbb1", "bbbb22", "cccc", "cccc"])
    batch = pa.RecordBatch.from_pydict({"doc_id": range(8), "row": range(8), "text": [t.encode() for t in texts], "prefix": [t[:4] for t in texts]})
    found = [tuple(r.values()) for out in text_tries._mark(iter([batch.slice(0, 3), batch.slice(3)])) for r in out.to_pylist()]
    assert sorted(found) == [(i, i, texts.index(t) < i) for i, t in enumerate(texts)]


def test_texts_judged_in_parts(monkeypatch):
    monkeypatch.setattr(filter_audit, "_PART_BYTES", 7)
    assert filter_audit._word_counts(b"one two\tone  three\n longerthanapart one ") == (6, 4)


def test_last_sequences_are_powers_of_two():
    for total in (0, 1, 4095, 4096, 4097, 3 * 4096 + 1234):
        found = last_sequences(total, 4096)
        assert sum(end - first for _, first, end in found) == total % 4096
        assert all((end - first).bit_count() == 1 for _, first, end in found)


def test_token_stream_is_whole_and_gapless(spark):
    rng = random.Random(4)
    words = ["token", "streams", "Cut", "anywhere,", "naïve", "1999", "…"]
    texts = [None, ""] + [" ".join(rng.choices(words, k=rng.choice([1, 10, 100, 900]))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = cut_token_stream(docs, TOKENIZER, capacity=256).collect()
    encode = Tokenizer.from_file(TOKENIZER).encode
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in found:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
    for i, text in enumerate(texts):
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, token_stream.END_ID], "<u4").tobytes()
        pieces = sorted(by_doc[i], key=lambda r: r["start"])
        assert b"".join(bytes(r["ids"]) for r in pieces) == ids
        assert [r["start"] for r in pieces] == [sum(q["length"] for q in pieces[:k]) for k in range(len(pieces))]
        assert {r["doc_tokens"] for r in pieces} == {len(ids) // 4}
    sizes = Counter()
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        sizes[at] += 1
    total = sum(r["length"] for r in found)
    assert sizes[256] == total // 256 and all(n == 1 and size.bit_count() == 1 for size, n in sizes.items() if size != 256)
