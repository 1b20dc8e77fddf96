"""Corpus operators against brute-force versions on small rows that the tests make up."""

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest

from townpulse.llm import fingerprints, line_dedup, mixing, near_duplicates, packing, passage_dedup, quality_classifier, quality_rules, substring_dedup

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, at string"


def made_up_rows():
    """Random words, with copies, edited copies, shared lines, nulls, ties and an odd long text."""
    r = random.Random(7)
    word = lambda: "".join(r.choice("abcdeé") for _ in range(r.randint(1, 7)))
    vocabulary = [word() for _ in range(400)]
    line = lambda: " ".join(r.choice(vocabulary) for _ in range(r.randint(3, 40))) + "."
    shared = [line() for _ in range(6)]
    texts = ["\n".join(r.choice(shared) if r.random() < 0.2 else line() for _ in range(r.randint(1, 9))) for _ in range(50)]
    for k in range(15):
        w = texts[k].split(" ")
        w[r.randrange(len(w))] = "Changed"
        texts += [texts[k], " ".join(w)]
    texts += [None, "", " \n\t", "x", "one two three", "a b c d", "a b c d e", "go " * 400, "same same", "lines\n" * 3, " ".join(vocabulary * 8)]
    return [(3 * k, t, "en", None if k % 9 == 0 else f"s{k % 4}", None, "clash", None) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_text_statistics(docs, rows):
    found = {r.doc_id: r for r in quality_rules.quality_rules(docs).collect()}
    for doc_id, text, *_ in rows:
        w = split(text)
        times = collections.Counter(zip(w, w[1:], w[2:]))
        again = {k for i in range(len(w) - 2) if times[tuple(w[i : i + 3])] > 1 for k in range(i, i + 3)}
        lines = [x for x in (text or "").split("\n") if split(x)]
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (len(w), sum(map(len, w)), len(again), len(lines) - len(set(lines)))
        assert r.base_failed == (len(w) < 50 or 100 * len(again) > 50 * len(w))


def test_boilerplate_leaves_and_depleted_documents_fail(spark):
    # Letters only, as digits are levelled when lines are compared.
    letters = str.maketrans("0123456789", "abcdefghij")
    words = lambda n, k: " ".join(f"w{k}x{i}".translate(letters) for i in range(n))
    notice = words(60, "notice")
    rows = [(k, f"{notice}\n{words(100 if k else 2, k)}", "en", "site", 0, "", "") for k in range(30)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {r.doc_id: r.text for r in quality_rules.keep_good(docs).collect()}
    assert kept == {k: words(100, k) for k in range(1, 30)}


def test_one_of_many_edited_copies_stays(spark):
    """Made-up copies of one text of ten lines, each with another line edited."""
    letters = str.maketrans("0123456789", "abcdefghij")
    line = lambda k: " ".join(f"w{k}x{i}".translate(letters) for i in range(12))
    copy = lambda k: "\n".join(line(f"{k}edit") if k and i == k % 10 else line(i) for i in range(10))
    rows = [(k, copy(k), "en", "site", 0, "", "") for k in range(51)]
    # An earlier text that is too short can't keep the line it shares.
    rows.append((-1, line(3), "en", "site", 0, "", ""))
    kept = {r.doc_id: r.text for r in quality_rules.keep_good(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {0: copy(0)}


def test_near_duplicates_equal_brute_force(docs, rows):
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, size=4).collect()}
    sets = {}
    for doc_id, text, *_ in rows:
        w = split(lower(text))
        sets[doc_id] = {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    root = {d: d for d in sets}
    for a, x in sets.items():
        for b, y in sets.items():
            if a < b and x and y and root[a] != root[b] and 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    assert {d: (r.n_shingles, r.component_id, r.kept) for d, r in found.items()} == {d: (len(s), root[d], root[d] == d) for d, s in sets.items()}


def test_edited_copies_around_the_limit_lose_no_link(spark):
    """Made-up copies of one text with few to many changed words, the original missing."""
    r = random.Random(11)
    base = [f"w{r.randrange(500)}" for _ in range(300)]
    texts = []
    for k in range(120):
        w = list(base)
        for at in r.sample(range(300), r.choice([2, 4, 6, 8, 10, 14])):
            w[at] = f"edit{k}x{at}"
        texts.append(" ".join(w))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert 1 < len(set(group)) < len(texts)
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {x.doc_id: x.component_id for x in found.collect()} == dict(enumerate(group))


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_repeated_lines_equal_brute_force(spark):
    r = random.Random(3)
    base = ["".join(r.choice("abcd ") for _ in range(r.randint(18, 30))).strip() for _ in range(40)]

    def edited(line):
        line = list(line)
        for _ in range(r.randint(0, 3)):
            k = r.randrange(len(line))
            line[k : k + r.randint(0, 1)] = r.choice(["", "é", "b"])
        return "".join(line)

    rows = [(k, "\n".join(edited(r.choice(base)) for _ in range(4)), "", "", 0, "", "") for k in range(50)]
    rows += [(90, None, "", "", 0, "", ""), (91, "", "", "", 0, "", "")]
    expected, seen = {}, []
    for doc_id, text, *_ in rows:
        for at, line in enumerate((text or "").split("\n")):
            line = line.strip(" \t\r")
            if len(line) >= line_dedup.MIN_CHARS:
                if any(abs(len(x) - len(line)) <= 2 and edits(x, line) <= 2 for x in seen):
                    expected.setdefault(doc_id, []).append(at)
                seen.append(line)
    assert expected
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {x.doc_id: sorted(x.gone) for x in line_dedup.repeated_lines(docs).collect()} == expected


def test_mix_meets_targets(docs, rows):
    found = mixing.mix_sources(docs).collect()
    assert len(found) == len(rows)
    by = collections.defaultdict(list)
    for r in found:
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 3
        by[r.source].append(r)
    total = sum(r.size for r in found)
    assert math.isclose(sum(x[0].target for x in by.values()), total)
    for x in by.values():
        assert abs(sum(r.taken for r in x) - x[0].target) <= 0.02 * x[0].target + 5


def test_target_stops_at_three_times_the_source():
    targets = mixing.source_targets({"a": 10, "b": 100, None: 90})
    assert targets["a"] == 30 and math.isclose(targets["b"], 170 * 2 / 3) and math.isclose(targets[None], 170 / 3)


def test_packing_keeps_every_id_once(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack(docs).collect()
    for doc_id, text, *_ in rows:
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert own[0].doc_tokens == len(ids)
    sequences = collections.defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sum(sequences[p.sequence_id])
        sequences[p.sequence_id].append(p.length)
    assert max(map(sum, sequences.values())) <= packing.SEQUENCE


def test_added_tokens_in_texts_get_their_own_id(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = "One page. <|endoftext|>Another <|endoftext|> <|endoftext"
    (piece,) = packing.pack(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    ids = np.frombuffer(piece.ids, "<u4").tolist()
    assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [1] and ids.count(50256) == 2


def test_window_cuts_are_optimal():
    r = random.Random(5)
    for _ in range(50):
        at = np.cumsum([0] + [r.randint(1, 6) for _ in range(12)])
        penalty = np.array([r.randint(0, 4) for _ in at])
        best = {0: 0}
        for j in range(1, len(at)):
            best[j] = min(best[i] + 8 - (at[j] - at[i]) + penalty[j] for i in range(j) if at[j] - at[i] <= 8)
        cuts = [0, *packing.window_cuts(at, penalty, 8)]
        assert sum(8 - (at[b] - at[a]) + penalty[b] for a, b in zip(cuts, cuts[1:])) == best[len(at) - 1]


def test_repeated_passages_are_found_inside_lines(spark):
    sentence = lambda k: " ".join(f"word{k}n{i}" for i in range(20)) + "."
    passage = " ".join(sentence(k) for k in range(3))
    rows = [(1, f"{sentence(10)} {passage}"), (2, f"{sentence(11)} {passage} {sentence(12)}"), (3, sentence(13)), (4, sentence(10)), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    (found,) = passage_dedup.repeated_passages(docs).collect()
    assert (found.doc_id, found.kept_doc_id, found.n_words, rows[1][1][found.start : found.stop].strip()) == (2, 1, 60, passage)
    assert {r.doc_id: r.text for r in passage_dedup.without_repeated_passages(docs).collect()}[2] == f"{sentence(11)} {sentence(12)}"


def test_passages_cut_in_mid_sentence_go_whole(spark):
    words = lambda k, n: " ".join(f"word{k}n{i}" for i in range(n))
    text = f"{words(1, 40)}. {words(2, 12)}. {words(3, 40)}. {words(4, 90)}."
    w = text.split()
    # The first passage holds one short sentence, the second none.
    cuts = {2: w[20:72], 3: w[100:150]}
    rows = [(1, text)] + [(k, f"{words(10 + k, 9)} {' '.join(c)} {words(20 + k, 9)}") for k, c in cuts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in passage_dedup.repeated_passages(docs).collect()}
    assert {k: (r.kept_doc_id, r.n_words) for k, r in found.items()} == {k: (1, len(c)) for k, c in cuts.items()}
    rest = {r.doc_id: r.text for r in passage_dedup.without_repeated_passages(docs).collect()}
    assert rest == {1: text} | {k: f"{words(10 + k, 9)} {words(20 + k, 9)}" for k in cuts}


def test_fingerprints_of_copies_agree(docs, rows):
    band = fingerprints.lexicon(docs)
    text = {d: t or "" for d, t, *_ in rows}
    found = fingerprints.fingerprints(docs.selectExpr("doc_id", "coalesce(text, '') text"), ["doc_id"], band).collect()
    by = {}
    assert len(found) == len(rows)
    for r in found:
        assert by.setdefault(text[r.doc_id], r.hashes) == r.hashes
    following = {r.doc_id: r.next_id for r in fingerprints.following(docs).collect()}
    ids = sorted(text)
    assert following == dict(zip(ids, ids[1:] + ids[:1]))


def test_suffix_array():
    r = random.Random(1)
    for k in range(300):
        text = bytes(r.choice(b"ab" if k % 2 else b"abcd") for _ in range(r.randint(0, 40)))
        assert substring_dedup.suffix_array(text) == sorted(range(len(text) + 1), key=lambda i: text[i:])


def test_repeated_bytes_equal_brute_force(docs, rows):
    found = {r.doc_id: r for r in substring_dedup.without_repeats(docs).collect()}
    text = {d: (t or "").encode() for d, t, *_ in rows}
    size = substring_dedup.LENGTH
    times = collections.Counter(t[i : i + size] for t in text.values() for i in range(len(t) - size + 1))
    for d, t in text.items():
        gone = bytearray(len(t))
        for i in range(len(t) - size + 1):
            if times[t[i : i + size]] > 1:
                gone[i : i + size] = b"\1" * size
        assert hashlib.sha256(found[d].rest).digest() == hashlib.sha256(bytes(c for c, g in zip(t, gone) if not g)).digest()


def test_weak_labels_agree_with_reviewed_quality(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scores = quality_classifier.document_scores(spark, tables)
    reviewed = scores.join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").select("kept", "quality").collect()
    assert sum(r.kept == (r.quality == 1) for r in reviewed) >= 0.9 * len(reviewed)
