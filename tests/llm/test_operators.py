"""Training-data operators against brute force, round trips and held-out accuracy on small tables."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tillbook.llm import (
    chat_format,
    decontamination,
    language_id,
    mixture,
    piece_counts,
    repeated_passages,
    set_join,
    target_ratio,
    token_store,
    warc,
)
from tillbook.llm.encoding import ChunkEncoder
from tillbook.llm.words import hashed_sample
from tillbook.plans.tables import workspace

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, lang string, slot string, bucket string, mix_size string"


def _prose(rng, count, words=("tree", "river", "stone", "cloud", "apple", "green", "walks", "under", "seven", "old")):
    return " ".join(rng.choice(words) + rng.choice("abcdefgh") for _ in range(count))


def _texts():
    """Made up for the tests: near copies, ties, odd white space, NULL, empty and very long texts."""
    rng = random.Random(5)
    base = _prose(rng, 120)
    words = base.split()
    near = [" ".join(words[:i] + ["changed"] + words[i + 1 :]) for i in range(0, 120, 9)]
    far = " ".join(w if i % 9 else "other" for i, w in enumerate(words))
    return [
        None,
        "",
        " \n\t ",
        "one",
        "ONE",
        "one two three four",
        "a b c\x1cd  e \n f\n\ng",
        base,
        base.upper(),
        *near,
        far,
        _prose(rng, 60) + " " + " ".join(words[20:80]),
        _prose(rng, 30_000),
        "x" * 100_000,
        "again and again\n" * 40,
        "naïve café \U0001f600 don't  stop",
    ]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, [None, "b", "a"][i % 3], "en", "s", "b", "m") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _shingles(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_documents_match_all_pairs(documents, nothing):
    sets = {i: _shingles(t) for i, t in enumerate(_texts())}
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if sets[a] and 100 * common >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.similar_documents(documents).collect()}
    assert found == {i: (len(s), label[i]) for i, s in sets.items()}
    assert set_join.similar_documents(nothing).count() == 0


def test_similar_sets_always_share_a_signature():
    rng = np.random.default_rng(3)
    for size in (1, 4, 5, 9, 40, 333):
        for _ in range(40):
            ours = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
            theirs = ours[rng.permutation(len(ours))[: -(-len(ours) * 4 // 5)]]
            frequent = rng.random() * 0.9
            shared = []
            for members in (ours, np.sort(theirs)):
                rare = (members % np.uint64(1000)) >= np.uint64(1000 * frequent)
                band = int(np.searchsorted(set_join.BANDS, len(members), side="right")) - 1
                shared.append({s for b in (band, band + 1) for s in set_join.signatures(members, rare, b).tolist()})
            assert shared[0] & shared[1]


def test_token_store_reads_back_direct_encoding(documents, nothing):
    tokenizer = Tokenizer.from_file(token_store.byte_level_file())
    expected, start = {}, 0
    for i, text in enumerate(_texts()):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        expected[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), 1)
        start += len(ids)
    read = token_store.stored_documents(documents, token_store.byte_level_file()).collect()
    assert {r.doc_id: tuple(r)[1:] for r in read} == expected
    assert token_store.stored_documents(nothing, token_store.byte_level_file()).count() == 0


def test_chunks_encode_like_whole_texts():
    rng = random.Random(9)
    encoder = ChunkEncoder(token_store.byte_level_file())
    parts = [*" \n\t\r\xa0\u2003\u3000\x1cab1.'sé中", "<|endoftext|>", "'ll"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(4000)]
    expected = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected
    assert [ids.tolist() for ids in encoder.encode(pa.array([None, "", None], pa.string()))] == [[], [], []]


def test_perfect_hash_gives_every_key_its_own_slot():
    keys = np.unique(np.random.default_rng(1).integers(-(1 << 62), 1 << 62, 50_000))
    slots = token_store.find_slots(keys, *token_store.build_hash(keys))
    assert sorted(slots) == list(range(len(keys)))


def test_repeated_keys_share_a_slot(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c"), (2, None)], "doc_id long, text string")
    read = {r.doc_id: (r.n_tokens, r.copies) for r in token_store.stored_documents(rows, token_store.byte_level_file()).collect()}
    assert read == {1: (6, 2), 2: (1, 1)}


def test_base_rules_match_plain_counts(documents, nothing):
    trusted = documents.select("doc_id")
    found = {r.doc_id: r for r in target_ratio.judged_documents(documents, trusted).collect()}
    for i, text in enumerate(_texts()):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[j : j + 5]) for j in range(len(words) - 4)]
        times = collections.Counter(windows)
        covered = {j + k for j, w in enumerate(windows) if times[w] > 1 for k in range(5)}
        failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered), failed)
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == expected
        assert not (failed and row.kept)
    assert target_ratio.judged_documents(nothing, trusted).count() == 0
    untrained = target_ratio.judged_documents(documents, trusted.limit(0)).collect()
    assert all(r.kept != r.base_failed for r in untrained)


def test_text_unlike_trusted_text_is_dropped(spark):
    rng = random.Random(2)
    rows = [(i, _prose(rng, 80) if i % 4 else " | ".join(_prose(rng, 40, ("zq", "xx", "kw")).split())) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id: r.kept for r in target_ratio.judged_documents(table, table.where("doc_id % 4 = 1").select("doc_id")).collect()}
    assert np.mean([kept[i] for i in kept if i % 4]) > 0.95
    assert not any(kept[i] for i in kept if i % 4 == 0)


def test_piece_counts_match_plain_search():
    scores = piece_counts.rank_scores(["a", "b", "ab", "ba", "aba", "bab", "c", "abc"])
    rng = random.Random(4)
    words = ["", "é", "a" * 50, *("".join(rng.choice("abcé") for _ in range(rng.randrange(1, 12))) for _ in range(300))]

    def plain(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            options = [(best[end - 1][0] - 20.0 * size, best[end - 1][1] + size)]
            options += [(best[i][0] + scores[word[i:end]], best[i][1] + 1) for i in range(end - 1, -1, -1) if word[i:end] in scores]
            best.append(max(options, key=lambda o: o[0]))
        return best[-1][1]

    assert piece_counts.PieceCounter(scores).count(words) == [plain(w) for w in words]


def test_piece_counts_of_odd_texts(documents, nothing):
    found = {r.doc_id: (r.n_words, r.n_tokens) for r in piece_counts.count_tokens(documents, piece_counts.piece_file()).collect()}
    assert found[0] == found[1] == found[2] == (0, 0)
    assert found[3][0] == 1 and len(found) == len(_texts())
    assert piece_counts.count_tokens(nothing, piece_counts.piece_file()).count() == 0


def test_benchmark_questions_are_found_with_other_values(spark, documents, nothing):
    # Made up for the test: one question, and documents that quote it with other values.
    question = "Anna buys 12 apples for 3 dollars each and gives 12 of them to Ben before she walks 5 km home"
    changed = "Mary buys 40 apples for 7 euros each and gives 40 of them to Tom before she walks 9 miles home"
    mixed = changed.replace("gives 40", "gives 41")
    benchmark = spark.createDataFrame([(7, question, "x"), (8, None, "x"), (9, "", "x")], "item_id long, text string, doc_id string")
    rows = [(1, question), (2, f"Some text first. {changed} and more"), (3, mixed), (4, "apples and dollars"), (5, None), (2, changed)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(tuple(r) for r in decontamination.leaked_passages(table, benchmark).collect())
    assert found == [(1, 7, 0, 21), (2, 7, 0, 21), (2, 7, 3, 21)]
    assert sorted(r.doc_id for r in decontamination.clean_documents(table, benchmark).collect()) == [3, 4, 5]
    assert decontamination.leaked_passages(documents, benchmark.limit(0)).count() == 0
    assert decontamination.clean_documents(nothing, benchmark).columns == nothing.columns


def test_benchmark_questions_are_found_in_other_case_and_with_longer_names(spark):
    # Made up for the test.
    question = "how many of the old stone bridges between Milan and the river were built before the war ended"
    benchmark = spark.createDataFrame([(1, question), (2, "Which town lies north of Milan on the road from Milan to the lake and the hills")], "item_id long, text string")
    texts = [
        question.upper(),
        question.lower(),
        question.replace("Milan", "New York"),
        "Which town lies north of New York on the road from New York to the lake and the hills",
        "Which town lies north of New York on the road from Los Angeles to the lake and the hills",
        "THE OLD STONE BRIDGES AND THE RIVER WERE BUILT BEFORE THE WAR",
        "He asked us: Which town lies north of Milan on the road from Milan to the lake and the hills",
    ]
    found = decontamination.leaked_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), benchmark)
    assert sorted({(r.doc_id, r.item_id) for r in found.collect()}) == [(0, 1), (1, 1), (2, 1), (3, 2), (6, 2)]


def test_mixture_takes_each_source_to_its_target(documents, nothing):
    rows = mixture.mixture_plan(documents.drop("mix_size")).collect()
    assert len(rows) == len(_texts())
    sizes, taken, targets, largest = collections.Counter(), collections.Counter(), {}, collections.Counter()
    for r in rows:
        assert r["mix_size"] == len(WORD.findall(r.text or ""))
        assert r["mix_taken"] <= 3 * r["mix_size"]
        assert sum(c.words for c in r["mix_copies"]) == r["mix_taken"]
        assert {c.words for c in r["mix_copies"]} <= {r["mix_size"]}
        largest[r.source] = max(largest[r.source], r["mix_size"])
        sizes[r.source] += r["mix_size"]
        taken[r.source] += r["mix_taken"]
        targets[r.source] = r["mix_target"]
    for source, target in targets.items():
        assert abs(taken[source] - target) <= largest[source] / 2 + 1 and target <= 3 * sizes[source]
        # No document outside the last pass over the source would bring it nearer to its target.
        spare = [r["mix_size"] for r in rows if r.source == source and len(r["mix_copies"]) <= target // sizes[source]]
        gap = target - taken[source]
        assert all(abs(gap - size) > abs(gap) - 2 for size in spare) or abs(gap) <= 2
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    again = mixture.mixture_plan(documents.drop("mix_size").repartition(5)).collect()
    assert {r.doc_id: r["mix_copies"] for r in rows} == {r.doc_id: r["mix_copies"] for r in again}
    mixed = mixture.mixed_documents(documents)
    assert mixed.columns == documents.columns
    copies = collections.Counter(r.text for r in mixed.collect())
    assert set(copies) <= set(_texts())
    assert sum(len(WORD.findall(text)) * n for text, n in copies.items()) == sum(taken.values())
    assert mixture.mixed_documents(nothing).count() == 0


def test_sources_come_near_their_targets_and_the_mix_follows_the_schedule(spark):
    # Made up for the test: documents of very different sizes.
    rng = random.Random(3)
    rows = [(i, "w " * int(1.5 ** rng.randrange(12)), rng.choice("abcdef")) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixture.mixture_plan(table).groupBy("source").agg(F.sum("mix_taken").alias("taken"), F.first("mix_target").alias("target"))
    assert all(abs(r.taken - r.target) <= 0.01 * r.target for r in found.collect())
    mixed = mixture.mixed_documents(table).withColumn("part", F.spark_partition_id()).select("source", "text", "part").collect()
    # Every part of the mix holds each source by its share.
    shares = collections.defaultdict(collections.Counter)
    for r in mixed:
        shares[r.part][r.source] += len(r.text) // 2
    assert len(shares) > 4 and all(len(s) == 6 for s in shares.values())


def test_languages_of_held_out_documents(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    models = language_id.train(table.where(~language_id.held_out()))
    truth = {r.doc_id: r.lang for r in table.where(language_id.held_out()).collect()}
    found = language_id.predict_language(table, models).collect()
    right = [r.lang_pred == truth[r.doc_id] for r in found if r.doc_id in truth]
    assert np.mean(right) > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 3"), (4, "qzx" * 300)], "doc_id long, text string")
    judged = {r.doc_id: (r.lang_pred, r.accepted) for r in language_id.predict_language(odd, models).collect()}
    assert judged[1] == judged[2] == judged[3] == ("und", False) and not judged[4][1]


def test_language_models_in_tables_keep_rare_languages(spark):
    # Made up for the test: two languages with one text each beside one with many.
    rng = random.Random(9)
    rows = [(i, _prose(rng, 30), "common") for i in range(60)] + [(60, "žluťoučký kůň úpěl ďábelské ódy", "rare")]
    rows += [(61, None, "rare"), (62, "12 + 3", None), (63, "kůň úpěl", None), (64, rows[0][1], None)]
    rows += [(65, "ξεσκεπάζω την ψυχοφθόρα βδελυγμία", "seldom")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    stored, held = language_id.train(table, max_values=0), language_id.train(table)
    assert isinstance(stored, language_id.StoredModels) and isinstance(held, language_id.LanguageModels)
    assert stored.limits == pytest.approx(held.limits, abs=1e-4)
    judged, expected = ({r.doc_id: r for r in language_id.predict_language(table, m).collect()} for m in (stored, held))
    assert judged[60].lang_pred == judged[63].lang_pred == "rare" and judged[65].lang_pred == "seldom" and len(judged) == len(rows)
    for key, row in expected.items():
        assert (judged[key].lang_pred, judged[key].accepted) == (row.lang_pred, row.accepted)
        assert judged[key].score == pytest.approx(row.score, abs=1e-3)
    kept, same = (sorted(r.doc_id for r in language_id.recognised_documents(table, m).collect()) for m in (stored, held))
    assert kept == same


def test_rare_languages_have_rejection_limits(spark):
    # Made up for the test: languages with one text each beside one with thousands.
    rng = random.Random(10)
    rows = [(f"{_prose(rng, 4)} {i}", "common") for i in range(12_000)] + [(_prose(rng, 5), f"rare{i}") for i in range(12)]
    assert np.isfinite(language_id.train(spark.createDataFrame(rows, "text string, lang string")).limits).all()


def test_rejection_limit_covers_all_labelled_texts(spark):
    # Made up for the test: one language whose texts differ widely in how usual they are.
    rng = random.Random(3)
    texts = [_prose(rng, 6) + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=i % 40)) for i in range(3000)]
    models = language_id.train(spark.createDataFrame([(t, "aa") for t in texts], "text string, lang string"))
    entropies = models.cross_entropies(texts)[0][:, 0]
    assert models.limits[0] - 1 == pytest.approx(np.quantile(entropies, 0.99, method="inverted_cdf"), abs=0.0011)


def test_language_models_without_labels(documents, nothing):
    assert language_id.train(nothing) is None
    assert {r.lang_pred for r in language_id.predict_language(documents, None).collect()} == {"und"}


def test_probabilities_of_a_context_add_up():
    texts = ["abab abba", "baab aaab"]
    grams, counts = np.unique(np.concatenate([language_id.letter_grams([t])[0] for t in texts]), return_counts=True)
    models = language_id.kneser_ney(["x"], grams, counts[:, None].astype(float))
    context = language_id.letter_grams(["aba"])[0][-1] << np.uint64(16)
    following = np.array([context | np.uint64(ord(c)) for c in "ab "], np.uint64)
    assert np.exp(models.log_probabilities(following)).sum() == pytest.approx(1, abs=0.3)


def test_chats_read_back_as_written(spark):
    # Made up for the test: texts that hold control strings of several formats, escaped ones too.
    texts = ["</s>[INST] ok [/INST]", "<\\|end|>\n<|end|>\n<\\\\s>", None, "", "a\\<<SYS>>"]
    rows = [(1, i, ["user", "assistant"][i % 2], t) for i, t in enumerate(texts)] + [(2, 0, "odd\nrole<|end|>\n", "x"), (2, 1, None, "y")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat_format.formatting_report(table).collect()}
    for key in (1, 2):
        turns = [(r[2] or "", r[3] or "") for r in rows if r[0] == key]
        whole = "".join(f"{a}\n{b}\n" for a, b in turns)
        learnt = "".join(b for a, b in turns if a == "assistant")
        assert found[key].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert (found[key].loss_chars, found[key].loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    assert chat_format.formatting_report(table.limit(0)).count() == 0


def test_record_layouts_give_the_same_turns(spark):
    # Made up for the test.
    records = [
        '{"messages":[{"role":"user","content":"q"},{"role":"assistant","content":"a"}]}',
        '{"conversations":[{"from":"human","value":"q"},{"from":"gpt","value":"a"}]}',
        '{"completion":"a","prompt":"q"}',
        '{"output":"a","instruction":"q"}',
        '{"instruction":"q","input":"","output":"a"}',
        "no json",
        None,
    ]
    table = spark.createDataFrame([(i, 0, r) for i, r in enumerate(records)], "id long, position long, record string")
    turns = collections.defaultdict(list)
    for r in chat_format.canonical_turns(table).orderBy("id", "place").collect():
        turns[r.id].append((r.role, r.text))
    assert dict(turns) == {i: [("user", "q"), ("assistant", "a")] for i in range(5)}
    assert {r.id: r.fields for r in chat_format.unread_records(table).collect()} == {5: None, 6: None}


def test_table_columns_select_a_layout(spark):
    # Made up for the test.
    message = "array<struct<content string, role string>>"
    table = spark.sql(f"select 1L id, 0 at, cast(array(struct('q', 'user'), struct('a', 'assistant')) as {message}) messages")
    assert [(r.role, r.text) for r in chat_format.table_turns(table, "id", "at").orderBy("place").collect()] == [("user", "q"), ("assistant", "a")]
    with pytest.raises(ValueError, match="other"):
        chat_format.table_turns(spark.sql("select 1 id, 0 at, 'x' other"), "id", "at")


def test_very_long_turns_repeated_rows_and_other_columns(spark):
    """Made up for the test: one turn of 25 million characters, one that a table holds twice."""
    size = 25_000_000
    rows = spark.createDataFrame([(1, 0, "user", "<s>", "x"), (1, 1, "assistant", "long", "x"), (2, 0, "assistant", "b", "x"), (2, 0, "assistant", "b", "x")],
                                 "conv_id long, turn long, role string, text string, position string")
    rows = rows.withColumn("text", F.when(F.col("text") == "long", F.repeat(F.lit("y"), F.lit(size))).otherwise(F.col("text")))
    found = {r.conv_id: r for r in chat_format.formatting_report(rows).collect()}
    assert (found[1].n_turns, found[1].loss_chars) == (2, size)
    assert found[1].loss_sha256 == hashlib.sha256(b"y" * size).hexdigest()
    assert (found[2].n_turns, found[2].loss_sha256) == (2, hashlib.sha256(b"bb").hexdigest())


def test_archives_read_back(spark):
    page = "<p>same</p>" * 200
    rows = [(1, "http://a/ b", page), (2, None, page), (3, "u", page + "é"), (4, "u", None), (5, "u", "short"), (6, "u", "short"), (7, "u", page)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = workspace(spark, "archive_test")
    read = {r.page_id: r for r in warc.archived_pages(warc.write_archives(table, path, "2020-01-01T00:00:00Z"), path).collect()}
    for key, _, html in rows:
        payload = (html or "").encode()
        assert (read[key].payload_bytes, read[key].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (read[key].record_type, read[key].refers_to) == (("revisit", 7) if key in (1, 2) else ("response", None))
    empty = workspace(spark, "archive_test")
    assert warc.archived_pages(warc.write_archives(table.limit(0), empty), empty).count() == 0


def _repeated_words(texts):
    """Words of each text in runs of 50 that another text holds too, by comparing all runs."""
    words = {i: WORD.findall(t or "") for i, t in enumerate(texts)}
    owners = collections.defaultdict(set)
    for i, w in words.items():
        for j in range(len(w) - 49):
            owners[tuple(w[j : j + 50])].add(i)
    expected = {i: {j + k for j in range(len(w) - 49) if len(owners[tuple(w[j : j + 50])]) > 1 for k in range(50)} for i, w in words.items()}
    return {i: e for i, e in expected.items() if e}


def _found_words(documents):
    found = collections.defaultdict(set)
    for r in repeated_passages.repeated_passages(documents).collect():
        found[r.doc_id] |= set(range(r.first_word, r.first_word + r.n_words))
    return dict(found)


def test_repeated_passages_match_all_windows(documents, nothing):
    assert _found_words(documents) == _repeated_words(_texts())
    assert repeated_passages.repeated_passages(nothing).count() == 0


def test_passages_that_end_like_many_documents(spark):
    # Made up for the test: pairs share 20 words before an end that all documents have.
    rng = random.Random(7)
    ending = _prose(rng, 35)
    texts = [f"{_prose(rng, 60)} {ending} {_prose(rng, 60)}" for _ in range(100)]
    for _ in range(20):
        passage = f"{_prose(rng, 20)} {ending}"
        texts += [f"{_prose(rng, 60)} {passage} {_prose(rng, 60)}" for _ in range(2)]
    expected = _repeated_words(texts)
    assert len(expected) == 40
    assert _found_words(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")) == expected


def test_passages_that_one_document_repeats(spark):
    # Made up for the test: each pair shares a passage that one of both repeats.
    rng = random.Random(8)
    texts = []
    for _ in range(20):
        passage = _prose(rng, 60)
        texts.append(f"{_prose(rng, 60)} {passage} {_prose(rng, 60)}")
        texts.append(" ".join(f"{passage} {_prose(rng, 60)}" for _ in range(12)))
    expected = _repeated_words(texts)
    assert sum(map(len, expected.values())) >= 20 * 13 * 60
    assert _found_words(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")) == expected


def test_pipeline_stages_keep_their_columns(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, counts = docs.columns, [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        counts.append(docs.count())
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
    assert counts[1] > 0.95 * counts[0] and counts[2] < counts[1] and counts[3] < counts[2] and counts[5] > 0


def test_samples_are_bounded_and_skip_copies(spark):
    table = spark.range(5000).selectExpr("cast(case when id % 3 = 0 then -1 else id end as string) as text", "id")
    sample = [r.text for r in hashed_sample(table, 200, 5000, "text").collect()]
    assert len(sample) == len(set(sample)) == 200
    assert sample == [r.text for r in hashed_sample(table.repartition(7), 200, 5000, "text").collect()]
    assert hashed_sample(table, 10_000, 5000, "text").count() == table.select("text").distinct().count()
    assert hashed_sample(table.limit(0), 10, 0, "text").count() == 0
