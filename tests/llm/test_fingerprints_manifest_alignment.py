"""SimHash groups, Merkle proofs and token alignment against plain versions on small rows that the tests make up."""

import collections
import hashlib
import os
import random
import re
import zlib

import pytest
import xxhash

from townpulse.llm import merkle, simhash, token_alignment

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, fingerprint string"


def made_up_rows():
    """Random words with copies, close copies, nulls, odd characters, a hot source and a repeated row."""
    r = random.Random(5)
    vocabulary = ["".join(r.choice("abcdeéñ") for _ in range(r.randint(1, 8))) for _ in range(300)]
    texts = [" ".join(r.choice(vocabulary) for _ in range(r.randint(4, 150))) for _ in range(60)]
    for k in range(40):
        w = texts[k].split(" ")
        w[r.randrange(len(w))] = r.choice(vocabulary)
        texts.append(" ".join(w))
    texts += texts[:5] + [None, "", " ", "\n\n", "One", "one two", "ONE  two\n three\t\t", "a▁b c", "x <|endoftext|> </s> <0x0A> y", "é" * 3000, "日本語 ﬁ ½ 🙂\r\n", "go " * 900, "\x1c \x1c\x00 \xa0x"]
    rows = [(7 * k + 1, t, None if k % 11 == 0 else "en", None if k % 10 == 0 else "big" if k % 3 else f"s{k % 7}é", None if k % 4 else k, "clash", None) for k, t in enumerate(texts)]
    return [*rows, rows[3], (None, "no id", "en", "", 5, "", ""), (10**6, "line\nbreak", "en", "alone", 5, "", "")]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5, "text")


def simhash_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def grouped(prints):
    """Smallest id reachable over links of two bits or fewer, for (doc_id, fingerprint) pairs."""
    group = {f: f for _, f in prints}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 2 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {f: new if g == old else g for f, g in group.items()}
    first = {}
    for doc_id, f in prints:
        if doc_id is not None:
            first[group[f]] = min(doc_id, first.get(group[f], doc_id))
    return [(doc_id, f, first.get(group[f])) for doc_id, f in prints]


def test_fingerprint_groups_equal_brute_force(docs, rows):
    found = [(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()]
    want = grouped([(row[0], simhash_by_hand(row[1])) for row in rows])
    assert collections.Counter(found) == collections.Counter(want)
    assert len({c for *_, c in want}) < len({f for _, f, _ in want}) < len(rows)


def test_every_pair_of_close_fingerprints_is_connected(spark):
    """A crowd around two centres, four bits apart, and made-up neighbours at one to three bits."""
    r = random.Random(3)
    prints = {0, (1 << 64) - 1}
    for centre in (r.getrandbits(64), r.getrandbits(64)):
        for _ in range(150):
            prints.add(centre ^ sum(1 << b for b in r.sample(range(64), r.randint(0, 3))))
    known = spark.createDataFrame([(simhash.signed(f),) for f in prints], "fingerprint long")
    links = {(r.a % 2**64, r.b % 2**64) for r in simhash.links(known).collect()}
    assert all((a ^ b).bit_count() <= 2 for a, b in links)
    group = {f: f for f in prints}
    for a, b in links:
        old, new = group[a], group[b]
        group = {f: new if g == old else g for f, g in group.items()}
    assert all(group[a] == group[b] for a in prints for b in prints if (a ^ b).bit_count() <= 2)


def test_long_texts_are_counted_in_pieces(monkeypatch):
    text = " ".join(f"w{k % 97}" for k in range(1000))
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "CHUNK", 7)
    assert simhash.fingerprint(text) == whole == simhash.signed(simhash_by_hand(text))


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_by_hand(doc_id, text, lang, source, n_chars, *_):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def tree_by_hand(nodes):
    """Root of a list of digests, and for each leaf its (left, right) siblings level by level."""
    members, paths = [[k] for k in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [range(a, min(a + 3, len(nodes))) for a in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for leaf in members[k]:
                    paths[leaf].append(("".join(nodes[i] for i in run if i < k), "".join(nodes[i] for i in run if i > k)))
        nodes, members = [sha(*[nodes[k] for k in run]) for run in runs], [sum([members[k] for k in run], []) for run in runs]
    return nodes[0], paths


def test_manifest_equals_trees_built_by_hand(docs, rows):
    leaves = docs.withColumn("leaf", merkle.leaf())
    found = merkle.manifest(leaves.select("doc_id", "source", "leaf", "node")).collect()
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees, want = {}, collections.Counter()
    for s in sources:
        own = sorted([(r[0] is not None, r[0] or 0, leaf_by_hand(*r)) for r in rows if r[3] == s])
        trees[s] = ([(doc_id if known else None, leaf) for known, doc_id, leaf in own], *tree_by_hand([leaf for *_, leaf in own]))
    root, upper = tree_by_hand([trees[s][1] for s in sources])
    for s, above in zip(sources, upper):
        own, subroot, paths = trees[s]
        for (doc_id, leaf), path in zip(own, paths):
            want[doc_id, s, leaf, tuple(path + above), subroot, root] += 1
    assert collections.Counter((r.doc_id, r.source, r.leaf, tuple(map(tuple, r.path)), r.subroot, r.root) for r in found) == want
    assert {r.node for r in found} == {"clash", ""}


def test_only_changed_documents_miss_the_root(spark, docs, rows, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = merkle.tamper_check(spark, str(tmp_path)).collect()
    changed = {r[0] for r in rows if r[0] is not None and zlib.crc32(str(r[0]).encode()) % 2 == 0 and "\n" in (r[1] or "")}
    assert changed and {r.doc_id for r in found if not r.verified} == changed
    assert all(r.verified == (r.folded_root == r.root) for r in found) and len(found) == len(rows)


def test_one_document_is_its_own_root(spark):
    [row] = merkle.manifest(spark.createDataFrame([(1, None, "f00d")], "doc_id long, source string, leaf string")).collect()
    assert (row.path, row.subroot, row.root) == ([], "f00d", "f00d")


def alignment_by_hand(texts):
    """Whole texts, encoded by the tokenizers' own libraries."""
    import sentencepiece
    from tokenizers import Tokenizer, decoders

    folder = os.environ["TOKENIZER_DIR"]
    a_side = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    # The byte-level alphabet: printable characters stand for themselves, the others for those from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    a_bytes = lambda i: bytes(letters[c] for c in a_side.id_to_token(i))

    def b_bytes(i):
        piece = b_side.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x..>", piece) else piece.replace("▁", " ").encode()

    def ends(ids, size):
        at, out = 0, {}
        for i in ids:
            at += size(i)
            out[at] = i
        return out

    documents = []
    for text in texts:
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        if not b"".join(map(a_bytes, a)) == b"".join(map(b_bytes, b)) == (" " + (text or "")).encode():
            documents.append((0, 0, [], ""))
            continue
        a_ends, b_ends = ends(a, lambda i: len(a_bytes(i))), ends(b, lambda i: len(b_bytes(i)))
        common = [0, *sorted(a_ends.keys() & b_ends.keys())]
        side = lambda side, low, high: ",".join(str(i) for at, i in side.items() if low < at <= high)
        groups = ";".join(f"{side(a_ends, low, high)}|{side(b_ends, low, high)}" for low, high in zip(common, common[1:]))
        documents.append((len(a), len(b), [(a_ends[at], b_ends[at]) for at in common[1:]], groups))
    counts = collections.Counter(pair for *_, links, _ in documents for pair in links)
    best = collections.defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    rows = [
        (n_a, n_b, len(links), len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), groups and hashlib.sha256(groups.encode()).hexdigest())
        for n_a, n_b, links, groups in documents
    ]
    return rows, counts, best


def test_alignment_equals_whole_texts_aligned_by_hand(docs, rows, monkeypatch):
    # Two runs at a time, so that counts are merged more than once.
    monkeypatch.setattr(token_alignment, "FAN_IN", 2)
    found = token_alignment.aligned_documents(docs).collect()
    want, _, _ = alignment_by_hand([r[1] for r in rows])
    assert collections.Counter(map(tuple, found)) == collections.Counter((r[0], *w) for r, w in zip(rows, want))
    assert any(w[0] == 0 and r[1] for r, w in zip(rows, want))


def test_token_pairs_count_every_link(docs, rows):
    runs = token_alignment.align(docs).filter("part is not null")
    found = token_alignment.token_pairs(token_alignment.pair_counts(runs)).collect()
    _, counts, best = alignment_by_hand([r[1] for r in rows])
    assert {(r.a_id, r.b_id): (r.links, r.best) for r in found} == {(a, b): (n, n == best[b]) for (a, b), n in counts.items()}


def test_runs_of_many_documents_split_and_merge_without_loss():
    import numpy as np
    import pandas as pd

    r = random.Random(9)
    pairs = [[r.randrange(40) << 32 | r.randrange(5) for _ in range(r.randint(0, 60))] for _ in range(50)]
    runs = [row for k in range(0, 50, 10) for row in token_alignment.sorted_runs([np.array(p, dtype=np.int64).tobytes() for p in pairs[k : k + 10]], k)]
    table = pd.DataFrame(runs, columns=token_alignment.names(token_alignment.RUN))
    total = collections.Counter()
    for _, part in table.groupby("part"):
        merged = token_alignment.merge(part).iloc[0]
        total.update(dict(zip(np.frombuffer(merged["pairs"], np.int64).tolist(), np.frombuffer(merged["links"], np.int64).tolist())))
    assert total == collections.Counter(code for p in pairs for code in p)


@pytest.mark.parametrize("job", [simhash.fingerprint_groups, merkle.tamper_check, token_alignment.alignment_summary])
def test_an_empty_table_gives_an_empty_result(spark, job, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert job(spark, str(tmp_path)).count() == 0
