"""The corpus operators against brute-force versions and exact round trips, on small made-up texts."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import fingerprints, host_quality, language_id, language_model, line_dedup, near_dedup, packing, passages, piece_sampling, token_output, tokens, words
from ledgerline.llm.packing_plan import Plan

SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, row LONG, version STRING"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abdeiknorst", k=rng.randint(2, 7))) for _ in range(n))


def odd_rows() -> list[tuple]:
    """NULL ids and texts, empty and blank texts, repeated rows and ids, other alphabets."""
    texts = [None, "", " \n\n ", "one", "İstanbul Straße ΑΣ́ 中文 😀▁x  y\tz", "Same text here", "Same text here", "a\n" * 40, "x" * 5000]
    rows = [(i, t, "en", "h", 1, "v") for i, t in enumerate(texts)]
    return [*rows, rows[5], (5, "another text of the same id", None, None, None, None), (None, "text without an id", "en", "h", 2, "v"), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts with exact and near copies, some at the edge of similarity, and a shared passage."""
    rng = random.Random(3)
    base = [sentence(rng, rng.choice([4, 30, 80, 200])) for _ in range(60)]
    texts = list(base)
    for text in base[:25]:
        for share in (0.0, 0.01, 0.03, 0.05):
            texts.append(" ".join(sentence(rng, 1) if rng.random() < share else w.upper() for w in text.split()))
    return [(i * 3, t, "en", f"host{i % 3}", i, "v") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


def folded(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("method", [near_dedup.near_duplicates, lambda df, n: fingerprints.similar_by_fingerprint(df)])
def test_near_duplicates_equal_brute_force(spark, corpus, method):
    size = 5
    sets = {}
    for doc_id, text, *_ in corpus:
        w = folded(text)
        sets[doc_id] = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    got = method(spark.createDataFrame(corpus, SCHEMA), size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_duplicates_keep_one_of_each_odd_group(odd):
    kept = near_dedup.without_near_duplicates(odd)
    assert kept.columns == odd.columns
    texts = [r.text for r in kept.collect()]
    assert texts.count("Same text here") == 1 and None in texts and "text without an id" in texts and "another text of the same id" in texts


def test_repeated_lines_go_where_they_occur_later(spark):
    passage = "first line\nsecond line\nthird line\nfourth line"
    rows = [(1, f"own\n{passage}\nend"), (2, f"{passage}\nother"), (3, "first line\nsecond line"), (4, f"{passage}\nmiddle\n{passage}"), (5, None)]
    got = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id LONG, text STRING")).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in got} == {1: (rows[0][1], 0), 2: ("other", 4), 3: (rows[2][1], 0), 4: ("middle", 8), 5: (None, 0)}


def test_shared_passages_are_found_and_cut(spark):
    rng = random.Random(5)
    passage = sentence(rng, 90).split()
    changed = [*passage[:30], "changed", *passage[31:50], *passage[52:]]
    short = sentence(rng, 20)
    own = [sentence(rng, 60) for _ in range(8)]
    rows = [(1, f"{own[0]} {' '.join(passage)} {own[1]}"), (2, f"{own[2]} {' '.join(passage)} {own[3]}"), (3, f"{own[4]}\n{' '.join(changed)}\n{own[5]}"), (4, f"{own[6]} {short}"), (5, f"{short} {own[7]}"), (6, None)]
    df = spark.createDataFrame(rows, "doc_id LONG, text STRING")
    found = {r.doc_id: r for r in passages.shared_passages(df).collect()}
    assert set(found) == {2, 3} and (found[2].start_word, found[2].n_words, found[2].source_word) == (60, 90, 60)
    assert found[3].start_word == 60 and found[3].n_words == 88 and found[3].equal_share > 0.9
    texts = {r.doc_id: r.text for r in passages.without_shared_passages(df).collect()}
    assert texts[2] == f"{own[2]} {own[3]}" and texts[3] == f"{own[4]}\n{own[5]}" and texts[1] == rows[0][1] and texts[5] == rows[4][1]


def test_passages_are_found_if_earlier_documents_have_parts(spark):
    rng = random.Random(7)
    rows, expected = [], set()
    for i in range(0, 200, 10):
        passage = sentence(rng, 60).split()
        parts = [passage[:45], passage[15:], passage, passage]
        rows += [(i + k, f"{sentence(rng, 40)} {' '.join(part)} {sentence(rng, 40)}") for k, part in enumerate(parts)]
        expected.add((i + 3, i + 2, 40, 60, 40))
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id LONG, text STRING")).collect()
    assert {(r.doc_id, r.source_id, r.start_word, r.n_words, r.source_word) for r in found} == expected


def test_packing_round_trip(spark, corpus, odd):
    df = spark.createDataFrame(corpus, SCHEMA).union(odd)
    tokenizer = tokens.WordTokens(tokens.vocabulary()).tokenizer
    expected = Counter()
    for doc_id, text in [(r.doc_id, r.text) for r in df.collect()]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for at in range(0, len(ids), 64):
            part = ids[at : at + 64]
            expected[doc_id, at // 64, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += 1
    got = packing.pack_documents(df, capacity=64).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == expected
    used = defaultdict(list)
    for r in got:
        used[r.sequence_id].append((r.offset, r.length))
    for places in used.values():
        assert [o for o, _ in sorted(places)] == [sum(n for _, n in sorted(places)[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert len(used) <= 1.05 * sum(r.length for r in got) / 64 + 1


def test_plan_places_every_piece_once():
    rng = np.random.default_rng(1)
    for n, capacity in ((20_000, 1000), (7, 10), (0, 10)):
        lengths = -np.sort(-np.clip(rng.lognormal(np.log(capacity / 6), 0.9, n).astype(int), 1, capacity))
        plan = Plan(dict(Counter(lengths.tolist())), capacity)
        if n:
            sequence, offset = plan.places(np.arange(n), lengths)
            taken = np.sort(np.concatenate([np.arange(o, o + x) + s * capacity for s, o, x in zip(sequence, offset, lengths)]))
            assert (np.diff(taken) > 0).all() and (offset + lengths).max() <= capacity
            assert len(set(sequence.tolist())) == plan.sequences <= 1.03 * lengths.sum() / capacity + 1


def test_token_matrices_hold_every_document(spark, corpus, odd):
    df = spark.createDataFrame(corpus, SCHEMA).union(odd)
    tokenizer = tokens.WordTokens(tokens.vocabulary()).tokenizer
    found = Counter()
    for row in token_output.packed_matrices(df, capacity=64).collect():
        positions = np.frombuffer(row.position_ids, "<u2")
        for (doc_id, start, ids), at in zip(token_output.unpack(row.asDict()), row.cu_seqlens):
            found[doc_id, start, tuple(ids.tolist())] += 1
            assert positions[at : at + len(ids)].tolist() == list(range(len(ids)))
    expected = Counter()
    for r in df.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
        expected.update((r.doc_id, at, tuple(ids[at : at + 64])) for at in range(0, len(ids), 64))
    assert found == expected


def test_pieces_round_trip_and_equal_the_library_without_dropout(spark, corpus, odd):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=piece_sampling.vocabulary())
    df = spark.createDataFrame(corpus, SCHEMA).union(odd)
    usual = piece_sampling.encode_pieces(df, dropout=0.0).where("lossless").collect()
    # The library can't tell a space from its own mark for one.
    marked = {r.doc_id for r in df.where("text like '%▁%'").collect()}
    expected = Counter((r.doc_id, tuple(model.encode(r.text))) for r in df.where("text is not null").collect() if r.doc_id not in marked)
    assert Counter((r.doc_id, tuple(r.piece_ids)) for r in usual if r.doc_id not in marked) == expected
    one, same, two = (piece_sampling.encode_pieces(df, seed=s) for s in (1, 1, 2))
    rows = lambda x: Counter((r.doc_id, tuple(r.piece_ids or ())) for r in x.collect())
    assert rows(one) == rows(same) != rows(two)
    restored = piece_sampling.decode_pieces(two).select("doc_id", "text").collect()
    assert Counter(map(tuple, restored)) == Counter((r.doc_id, r.text) for r in df.collect())


def test_each_occurrence_of_a_word_has_its_own_pieces():
    known = piece_sampling.Pieces(piece_sampling.vocabulary())
    text = " ".join(["understanding"] * 500)
    ids, bounds = known.encode(["", text, text], 1, 0.1)
    one, two = ids[bounds[1] : bounds[2]].tolist(), ids[bounds[2] :].tolist()
    assert bounds[1] == 0 and one == two and known.decode(one) == text
    spelled = b"|".join(known.values[i] for i in one).split(b" ")[1:]
    usual = known.encode(["understanding"], 1, 0.0)[0]
    share = sum(x.strip(b"|") == b"|".join(known.values[i] for i in usual).strip() for x in spelled) / 500
    assert len(spelled) == 500 and len(set(spelled)) > 20 and 0.1 < share < 0.9


def test_parts_merged_at_once_equal_parts_merged_one_by_one(corpus):
    known = piece_sampling.Pieces(piece_sampling.vocabulary())
    # Made-up words: characters outside the vocabulary, blanks only, and longer than a block takes.
    odd = ["é", "日本語", "😀ab", "   ", "\n", "\x00z", "ß😀" * 10, "banana" * 20]
    texts = [text for _, text, *_ in corpus if text]
    parts = sorted({part for text in texts for part in piece_sampling.PARTS.findall(text)} | set(odd))
    keys = np.arange(1, len(parts) + 1, dtype=np.uint64) * np.uint64(words.GOLDEN)
    for dropout in (0, 1 << 29, 1 << 31):
        ids, sizes = known.merge_all(parts, keys, dropout)
        expected = [known.merge(part, int(key), dropout) for part, key in zip(parts, keys)]
        assert sizes.tolist() == [len(x) for x in expected]
        assert ids.tolist() == [i for x in expected for i in x]


def test_text_measures_equal_brute_force(spark, corpus, odd):
    repeated = [(900, "a b c d e f a b c d e g a b\nx y\n x y\nx y\n\n\n#$ %& é|<>", "en", "h", 1, "v"), (901, "z " * 30, "en", "h", 1, "v")]
    df = spark.createDataFrame([*corpus, *repeated], SCHEMA).union(odd)
    expected = Counter()
    for r in df.collect():
        w = WORD.findall(r.text or "")
        windows = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
        times = Counter(windows)
        covered = {i + k for i, x in enumerate(windows) if times[x] > 1 for k in range(5)}
        lines = [x for x in (r.text or "").split("\n") if WORD.search(x)]
        expected[r.doc_id, len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in r.text or ""), len(lines) - len(set(lines)), len(covered)] += 1
    got = host_quality.judge_documents(df)
    assert Counter(tuple(r) for r in got.select("doc_id", *host_quality.MEASURES).collect()) == expected


def test_failing_hosts_are_dropped(spark):
    good, bad = "one two three four five six seven eight nine ten eleven", "short"
    rows = [(i, bad if i % 10 else good, "bad") for i in range(60)] + [(100 + i, good if i % 10 else bad, "good") for i in range(60)] + [(200, good, None)]
    got = host_quality.judge_documents(spark.createDataFrame(rows, "doc_id LONG, text STRING, source STRING")).where("kept").select("doc_id").collect()
    kept = {r.doc_id for r in got}
    assert kept == {100 + i for i in range(60) if i % 10} | {200}


def test_languages_of_held_out_texts(spark):
    rng = random.Random(7)
    alphabets = {"aa": "abcde", "bb": "cdefg", "cc": "абвгд"}
    text = lambda lang: " ".join("".join(rng.choices(alphabets[lang], k=5)) for _ in range(20))
    rows = [(i, text(lang), lang) for i, lang in enumerate(list(alphabets) * 40)]
    model = language_id.learn(spark.createDataFrame(rows[:90], "doc_id LONG, text STRING, lang STRING"))
    held = spark.createDataFrame([*rows[90:], (500, None, "aa"), (501, "12 !?", "aa"), (502, "", None), (503, "zyx wvu tsr qpo nml " * 9, "aa")], "doc_id LONG, text STRING, lang STRING")
    got = {r.doc_id: r for r in language_id.predict(held, model).collect()}
    assert all(got[i].lang_pred == lang and got[i].accepted for i, _, lang in rows[90:])
    assert all(got[i].lang_pred == "und" and got[i].score == 0 and not got[i].accepted for i in (500, 501, 502))
    assert not got[503].accepted
    assert {r.doc_id for r in language_id.accepted_documents(held, model).collect()} == {i for i, *_ in rows[90:]}


def test_language_model_counts_and_probabilities(spark, corpus, odd):
    df = spark.createDataFrame(corpus, SCHEMA).union(odd.where("doc_id is not null"))
    got = language_model.score_texts(df, F.col("doc_id") % 7 != 2).collect()
    counts = Counter()
    for r in df.collect():
        if r.doc_id % 7 != 2:
            counts.update([*folded(r.text), None])
    total, kinds = sum(counts.values()), len(counts)
    expected = defaultdict(list)
    for r in df.collect():
        own = [*folded(r.text), None]
        expected[r.doc_id].append((len(own), sum(counts[w] > 0 for w in own), sum(np.log10((counts[w] + 1) / (total + kinds + 1)) for w in own)))
    for r in got:
        assert r.train_tokens == total and r.held_out == (r.doc_id % 7 == 2) and np.isfinite(r.score) and r.score < 0
        assert any((r.n_tokens, r.n_known) == (n, k) and abs(r.base_score - s) < 1e-6 * max(1, abs(s)) for n, k, s in expected[r.doc_id])
    assert sum(r.score for r in got if not r.held_out) > sum(r.base_score for r in got if not r.held_out)


def test_words_of_one_class_are_told_apart_by_context(spark):
    rng = random.Random(11)
    common = [f"common{i}" for i in range(language_model.OWN)]
    # Made-up words with equal endings and counts, which only the word before tells apart.
    pairs = ["redxy sunxy", "bluexy moonxy"]
    texts = [" ".join(f"{rng.choice(pairs)} {' '.join(rng.sample(common, 3))}" for _ in range(50)) for _ in range(40)]
    texts += [" ".join(common * 30), " ".join(pairs), "redxy moonxy bluexy sunxy"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING")
    scores = {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") <= 40).collect()}
    assert scores[41] > scores[42] + 0.1


def test_class_probabilities_add_up_to_one():
    known = language_model.Known(*(np.zeros(0, np.int64) for _ in range(3)), np.ones(language_model.CLASSES), np.arange(language_model.CLASSES))
    model = language_model.Vectors.start(known)
    classes = np.arange(language_model.CLASSES)
    before = np.full((language_model.CONTEXT, len(classes)), 3)
    assert abs(np.exp(language_model.log_probabilities(model, classes, before)).sum() - 1) < 1e-4


def test_probabilities_of_all_words_add_up_to_one():
    """Also within classes, which are small even when there are many words."""
    rng = np.random.default_rng(4)
    count = 20_000
    times = np.sort((1e6 / np.arange(1, count + 1)).astype(np.int64))[::-1]
    classes = language_model.word_classes(rng.integers(0, language_model.ENDINGS, count))
    class_counts = np.bincount(classes, times, language_model.CLASSES)
    class_counts[language_model.RARE :] = 100, 1000
    known = language_model.Known(np.sort(rng.integers(-(2**63), 2**63, count)), times, classes, class_counts + 1, class_counts)
    members, model = language_model.Members.of(known), language_model.Vectors.start(known)
    model = model._replace(context=rng.normal(0, 0.5, model.context.shape).astype(np.float32), members=rng.normal(0, 0.5, model.members.shape).astype(np.float32))
    every = np.arange(len(members.classes) - 1)
    # The same three words before every word.
    rows = np.column_stack((np.tile([5, 700, 9000], (len(every), 1)), every)).ravel()
    scores = language_model.token_scores(model, members, rows)[3::4]
    assert abs(np.exp(scores.astype(float)).sum() - 1) < 1e-3
    compared = np.bincount(classes)[classes]
    assert (compared * times).sum() / times.sum() < 150
    assert np.array_equal(members.find(known.hashes, np.zeros(count, np.int64)), np.argsort(np.argsort(classes, kind="stable")))


def test_fingerprints_estimate_similarity(spark, corpus, odd):
    rows = fingerprints.edit_response(spark.createDataFrame(corpus, SCHEMA)).collect()
    texts = {i: t for i, t, *_ in corpus}
    order = sorted(texts, reverse=True)
    following = dict(zip(order, order[1:] + order[:1]))
    shingle = lambda t: {tuple(folded(t)[i : i + 5]) for i in range(max(1, len(folded(t)) - 4))}
    errors = []
    import hashlib

    for r in rows:
        text, after = texts[r.doc_id], texts[following[r.doc_id]]
        edited = text[: len(text) - len(text) // 3] + after[: len(text) // 3]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        errors += [abs(near - len(shingle(text) & shingle(x)) / len(shingle(text) | shingle(x))) for near, x in ((r.near_edited, edited), (r.near_next, after))]
    assert len(rows) == len(texts) and max(errors) < 0.25 and np.mean(errors) < 0.04
    assert fingerprints.edit_response(odd).count() == odd.count()


@pytest.mark.parametrize("rows", ["odd", "empty"])
def test_odd_and_empty_tables(spark, odd, rows):
    df = odd if rows == "odd" else odd.limit(0)
    n = df.count()
    assert near_dedup.near_duplicates(df).count() == n
    assert line_dedup.without_repeated_lines(df).count() == n
    assert passages.without_shared_passages(df).count() == n
    assert host_quality.judge_documents(df).count() == n
    assert fingerprints.fingerprints(df).count() == n
    assert language_model.score_texts(df, F.lit(True)).count() == n
    assert fingerprints.edit_response(df).count() == n
    assert packing.pack_documents(df).count() >= n
    assert piece_sampling.encode_pieces(df).count() == n


def test_long_texts_hash_like_their_words():
    text = ("word " * 700_000) + "y" * 3_000_000
    found = words.words(*words.utf8(pa.array([text, None, "Word"])))
    assert len(found.hashes) == 700_002 and len(set(found.hashes[:700_000].tolist())) == 1 and found.hashes[-1] == found.hashes[0]


def test_words_are_tokenised_as_in_their_texts(monkeypatch):
    """Also when the table of words is crowded, and when it starts anew between batches."""
    monkeypatch.setattr(tokens, "PLACES", 12)
    monkeypatch.setattr(tokens, "HELD_WORDS", 1500)
    rng = random.Random(8)
    odd = ["It's", "ΣΑΣ", "e\u0301te\u0301", "don't!", "x<|endoftext|>Y", "<|ENDOFTEXT|>", "Straße,", "a\u00a0b", "10.000", "😀😀", "\u0345"]
    tokeniser = tokens.WordTokens(tokens.vocabulary())
    for _ in range(6):
        texts = [" ".join(rng.choice(odd) if rng.random() < 0.1 else sentence(rng, 1).title() for _ in range(rng.randint(0, 60))) for _ in range(30)] + ["", None]
        ids, bounds = tokeniser.encode(pa.array(texts))
        expected = [tokeniser.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == expected


def test_ids_beyond_sixteen_bits_are_refused(spark):
    with pytest.raises(Exception, match="doesn't fit 16 bits"):
        token_output.packed_matrices(spark.createDataFrame([(1, "a", *[None] * 4)], SCHEMA), end_id=70000).collect()
