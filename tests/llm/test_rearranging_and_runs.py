"""Fill-in-middle, periodic runs and fingerprint groups against plain versions on small made-up texts."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from tillbook.llm import fingerprint_join, infilling, periodic_runs
from tillbook.llm.words import hashed_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, pieces string, form string, mark string"


def _texts():
    """Made up for the tests: loops, near copies, marks, odd white space, NULL, empty and long texts."""
    rng = random.Random(7)
    prose = [rng.choice(["tree", "river", "stone", "cloud", "walks"]) + rng.choice("abcdefgh") for _ in range(400)]
    return [
        None,
        "",
        " \n\t ",
        "one",
        "ONE",
        "x<P>y",
        "x<S",
        "<M>",
        "<",
        "P>",
        "a b c\x1cd  e \n f\n\ng",
        "spam " * 3000,
        "again and again\n" * 40,
        "head " + "one two three four five six seven eight " * 2 + "one two three tail",
        "a a a a a a a a a a a a a b " * 9 + "end",
        " ".join(prose),
        " ".join(prose).upper(),
        " ".join(prose[:390]) + " changed",
        " ".join(prose[:100] + prose[:100] + prose[:57]),
        "naïve café \U0001f600 don't  stop " * 5,
        "x" * 100_000,
    ]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "p", "f", "m") for i, t in enumerate(_texts())] + [(None, "lost", "p", "f", "m")], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _infilled(doc_id, text):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_match_string_slicing_and_come_back(spark, documents, nothing):
    texts = _texts() * 20
    many = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r for r in infilling.restored_texts(infilling.fill_in_middle(many)).collect()}
    assert {r.form for r in found.values()} == {"plain", "psm", "spm"}
    for i, text in enumerate(texts):
        r = found[i]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == _infilled(i, text or "")
        assert r.restored == (text or "")
        assert r.output_sha256 == hashlib.sha256(r.output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256(r.restored.encode()).hexdigest()
    assert infilling.fill_in_middle(documents).where("doc_id is null").count() == 1
    assert infilling.restored_texts(infilling.fill_in_middle(nothing)).count() == 0


def test_piece_table_keeps_its_buffers():
    table = infilling.rearranged(b"onetwothree", 3, 6, "spm")
    assert table.buffers == (b"onetwothree", infilling.MARK_BYTES)
    assert table.content() == b"<S>three<P>one<M>two"
    assert infilling.restored(table.content(), "spm").content() == b"onetwothree"


def _plain_runs(words):
    """Every run by comparing all words at all distances."""
    n, runs = len(words), {}
    for q in range(1, n // 2 + 1):
        i = q
        while i < n:
            if words[i] != words[i - q]:
                i += 1
                continue
            first = i
            while i < n and words[i] == words[i - q]:
                i += 1
            start, length = first - q, i - first + q
            if length >= max(12, 2 * q):
                runs.setdefault((start, length), q)
    return sorted((s, length, q) for (s, length), q in runs.items())


def _found_runs(texts):
    import pyarrow as pa

    words, bounds = hashed_words(pa.array(texts), fold_case=False)
    start, length, period = periodic_runs.find_runs(words, bounds)
    text = np.searchsorted(bounds, start, side="right") - 1
    return [sorted(zip((start - bounds[text])[text == i].tolist(), length[text == i].tolist(), period[text == i].tolist())) for i in range(len(texts))]


@pytest.mark.parametrize("letters", ["ab", "abc", "abcdefghij"])
@pytest.mark.parametrize("slice_size", [1 << 20, 7])
def test_runs_equal_a_comparison_of_all_words(monkeypatch, letters, slice_size):
    monkeypatch.setattr(periodic_runs, "SLICE", slice_size)
    rng = random.Random(len(letters))
    texts = []
    for _ in range(150):
        words = [rng.choice(letters) for _ in range(rng.randrange(90))]
        for _ in range(rng.randrange(4)):
            part = words[rng.randrange(len(words) + 1) :][: rng.randrange(1, 40)]
            words[rng.randrange(len(words) + 1) :][:0] = part
            words += part * rng.randrange(4)
        texts.append(" ".join(words))
    assert _found_runs(texts) == [_plain_runs(t.split()) for t in texts]


def test_collapsed_texts_keep_one_period(documents, nothing):
    found = {r.doc_id: r for r in periodic_runs.periodic_runs(documents).collect()}
    for i, text in enumerate(_texts()):
        words = WORD.findall(text or "")
        runs = _plain_runs(words) if len(words) < 1500 else [(0, len(words), 1)]
        assert [tuple(r) for r in found[i].runs] == sorted(runs, key=lambda r: (r[0], r[2]))
        dropped = {j for s, length, q in runs for j in range(s + q, s + length)}
        assert found[i].collapsed == " ".join(w for j, w in enumerate(words) if j not in dropped)
    report = {r.doc_id: r for r in periodic_runs.run_report(documents).collect()}
    assert (report[11].start, report[11].length, report[11].period, report[11].exponent_milli) == (0, 3000, 1, 3_000_000)
    assert report[11].runs_sha256 == hashlib.sha256(b"0,3000,1\n").hexdigest()
    assert report[0].n_runs == 0 and report[0].start is None and report[0].exponent_milli is None
    assert report[0].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert periodic_runs.run_report(nothing).count() == 0


def _fingerprint(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(marks, radius=4):
    label = list(range(len(marks)))
    for _ in marks:
        before = list(label)
        for a in range(len(marks)):
            for b in range(a):
                if (marks[a] ^ marks[b]).bit_count() <= radius:
                    label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return label
    return label


def test_near_copies_match_all_pairs(documents, nothing):
    marks = [_fingerprint(t) for t in _texts()]
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in fingerprint_join.near_copies(documents).collect()}
    assert {i: found[i] for i in range(len(marks))} == {i: (f"{m:016x}", c) for i, (m, c) in enumerate(zip(marks, _components(marks)))}
    assert found[None][1] is None
    assert fingerprint_join.near_copies(nothing).count() == 0


@pytest.mark.parametrize("count", [1, 1 << 22, 1 << 30, 1 << 36])
def test_links_connect_as_all_pairs_do(spark, monkeypatch, count):
    """Tiles of a few rows, so that keys spread over several of them."""
    monkeypatch.setattr(fingerprint_join, "TILE", 50)
    rng = random.Random(count)
    marks = {rng.getrandbits(64) for _ in range(60)} | {0, 1, 3, (1 << 64) - 1}
    for _ in range(3):
        marks |= {m ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 6))) for m in list(marks)}
    marks = sorted(marks)
    signed = [m - (1 << 64) if m >> 63 else m for m in marks]
    links = fingerprint_join.fingerprint_links(spark.createDataFrame([(m,) for m in signed], "mark long"), count).collect()
    place = {m: i for i, m in enumerate(signed)}
    label = fingerprint_join._join(np.arange(len(marks)), *np.array([(place[r.a], place[r.b]) for r in links]).T)
    assert label.tolist() == _components(marks)


def test_fingerprints_within_the_radius_agree_on_a_choice_of_blocks():
    rng = random.Random(1)
    for count in (1, 1 << 22, 1 << 30, 1 << 40):
        masks = fingerprint_join.block_choices(count)
        for _ in range(300):
            differ = sum(1 << b for b in rng.sample(range(64), 4))
            assert any(not differ & m for m in masks)
