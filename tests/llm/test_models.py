"""Learned and packed results against direct computation, on rows made up for the tests."""

import collections
import datetime as dt
import hashlib
import itertools
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
import pyarrow as pa
from pyspark.sql import functions as F

from lectern.llm.hashing import chunks
from lectern.llm.language_model import PieceModel, WordShares, score_texts
from lectern.llm.neighbours import PrefixForest, nearest_vectors
from lectern.llm.packing import SequencePlan, UnitEncoder, pack_documents, piece_starts
from lectern.llm.revisits import resolve_revisits
from lectern.llm.secrets import labelled_findings, mask_secrets, other_candidates, pattern_findings, secret_report
from lectern.llm.secrets import train_network, window
from lectern.llm.toxicity import fit_chain, score_chain, without_rejected

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
ODD = [None, "", " \n", "x", "a  b  c\n\n", "<|endoftext|> don't\t\t12", "日本 　 \U0001f600" * 3]


def test_chain_finds_held_out_toxic_texts(spark):
    rnd = random.Random(1)
    words = [f"word{k}" for k in range(300)]
    rows = []
    for i in range(1500):
        bad, poor = i % 7 == 0, i % 3 == 0
        text = rnd.choices(words, k=40) + ["nasty" + rnd.choice("abcdef")] * bad + ["spam!!"] * poor
        rnd.shuffle(text)
        rows.append((i, " ".join(text), int(poor), int(bad)))
    rows += [(2000 + k, t, None, None) for k, t in enumerate([None, "", "x " * 50_000])]
    table = spark.createDataFrame(rows, "doc_id long, text string, poor int, rejected int")
    chain = fit_chain(table.where("doc_id < 1000"), ["poor", "rejected"])
    found = {r.doc_id: r.rejected for r in score_chain(table, chain).collect()}
    truth = {r[0]: bool(r[3]) for r in rows}
    assert sum(found[i] == truth[i] for i in range(1000, 1500)) >= 495
    assert not any(found[2000 + k] for k in range(3))
    kept = without_rejected(table, chain)
    assert kept.columns == table.columns and kept.count() == sum(not v for v in found.values())
    nothing = fit_chain(table.limit(0), ["poor", "rejected"])
    assert without_rejected(table, nothing).count() == len(rows)


def plain_report(text):
    """Pattern findings as described, one pattern at a time."""
    text = text or ""
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                        r"""([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    joined = ",".join(f"{('assign', 'access', 'hex')[k]}:{s}:{e}" for s, k, e in sorted(spans))
    return (*[sum(k == j for _, k, _ in spans) for j in range(3)], hashlib.sha256(joined.encode()).hexdigest())


def test_secret_patterns_and_masking(spark):
    # Invented credentials.
    texts = ["é Password = 'hunter2hunter2' end", "token:short token=token=abcdefgh1", "AKIA" + "A1" * 8,
             "x" + "0a" * 20 + "g", "api_key: 12345678 apikey=\"" + "ab12" * 10 + "\"", "toKen = abcdefgh12",
             *ODD]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("start", F.lit(1))
    found = {r.doc_id: tuple(r)[1:5] for r in secret_report(table, None).collect()}
    assert found == {i: plain_report(t) for i, t in enumerate(texts)}
    masked = {r.doc_id: r.text for r in mask_secrets(table, None).collect()}
    assert masked[0] == "é [secret]' end" and masked[3] == "x[secret]g"
    assert masked[4] == 'api_key: 12345678 apikey="'.replace("api_key: 12345678 apikey=\"", "[secret] [secret]") + '"'
    assert all(masked[i] == texts[i] for i in range(6, len(texts)))


def test_network_tells_secrets_from_numbers():
    rnd = random.Random(2)
    texts, target = [], []
    for k in range(400):  # invented keys against long numbers
        value = "".join(rnd.choices("0123456789abcdef" if k % 2 else "0123456789", k=40 if k % 2 else 16))
        texts.append(("some words token = \"" if k % 2 else "some other words ") + value + " more")
        target.append(k % 2)
    codes = np.array([window(t, t.index(next(c for c in t if c.isdigit() or c == '"')) + 0, len(t) - 5)
                      for t in texts])
    network = train_network(codes[:300], np.array(target[:300], dtype=float))
    right = (network.probability(codes[300:]) >= network.threshold) == np.array(target[300:])
    assert right.mean() > 0.9
    assert train_network(codes[:4], np.array(target[:4], dtype=float)) is None


def test_network_finds_secrets_that_the_patterns_miss(spark):
    # Invented prose and credentials.
    rnd = random.Random(4)
    alnum = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    syllables = ["ver", "ti", "on", "sha", "men", "lo", "re", "que", "ka", "zu"]

    def words(n):
        return " ".join("".join(rnd.choices(syllables, k=rnd.randint(2, 5))) for _ in range(n))

    def drawn(n, letters=alnum):
        return "".join(rnd.choices(letters, k=n))
    missed = [lambda: "Bearer " + drawn(40), lambda: "ghp_" + drawn(36), lambda: "client_key = " + drawn(24),
              lambda: "pwd: " + drawn(14), lambda: drawn(40, "0123456789ABCDEF"), lambda: "id=" + drawn(300)]
    harmless = [lambda: "see: " + words(1) + "_" + words(1), lambda: "2026-01-05T1200", lambda: words(1) + "=" * 30,
                lambda: "order 4400120934857711", lambda: f"{words(1)}/{words(1)}/{words(1)}-{rnd.randint(1, 999)}"]
    rows = [(k, f"{words(30)} {missed[k % 6]()} {words(9)}") for k in range(240)]
    rows += [(k, f"{words(30)} {harmless[k % 5]()} {words(9)}") for k in range(240, 480)]
    rows += [(k, f"{words(9)} secret = {drawn(20)}") for k in range(480, 500)] + [(500, None), (501, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    network = train_network(*labelled_findings(table))
    found = {r.doc_id: r.n_network for r in secret_report(table, network).collect()}
    assert sum(found[k] > 0 for k in range(240)) >= 0.9 * 240
    assert sum(found[k] > 0 for k in range(240, 502)) <= 0.02 * 262
    masked = {r.doc_id: r.text for r in mask_secrets(table, network).collect()}
    assert all(("[secret]" in masked[k]) == (found[k] > 0) for k in range(480))
    assert train_network(*labelled_findings(table.limit(0))) is None


def test_candidates_overlap_no_finding():
    text = "token=abcdefgh12345678901234 x: value-of-8 k='" + "z9" * 9 + "' AKIA" + "B2" * 10 + "/more0 short: a1"
    spans = other_candidates(text, pattern_findings(text))
    assert [text[s:e] for s, e in spans] == ["value-of-8", "z9" * 9]


def test_units_encode_like_whole_texts():
    encoder = UnitEncoder(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    texts = [t or "" for t in ODD] + ["  lead", "trail  ", "a   b", "one two one two"] * 2
    whole = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    for row, data, offsets in chunks(pa.array(texts)):
        ids, first = encoder.encode(data, offsets)
        assert [ids[a:b].tolist() for a, b in itertools.pairwise(first)] == whole[row:row + len(first) - 1]


def test_plan_places_every_piece_once():
    rnd = random.Random(4)
    for counts in ({}, {2048: 3}, {1: 5000}, {700: 1000, 648: 1000, 1400: 999, 30: 7},
                   collections.Counter(min(2048, int(rnd.expovariate(1 / 600)) + 1) for _ in range(20_000))):
        plan = SequencePlan(dict(counts), 2048)
        fill, seen = collections.defaultdict(list), 0
        for length, n in counts.items():
            sequence, offset = plan.find(np.full(n, length), np.arange(n))
            seen += n
            for s, o in zip(sequence.tolist(), offset.tolist()):
                fill[s].append((o, length))
        assert seen == sum(map(len, fill.values()))
        for places in fill.values():
            places.sort()
            assert [o for o, _ in places] == [0, *itertools.accumulate(n for _, n in places[:-1])]
            assert sum(n for _, n in places) <= 2048
        assert len(fill) <= 1.01 * math.ceil(sum(k * n for k, n in counts.items()) / 2048) + 350 * (700 in counts)


def test_packed_pieces_hold_the_tokens(spark):
    texts = [*ODD, "word " * 5000, "a b c"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("length", F.lit(0))
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    rows = {(r.doc_id, r.piece): r for r in pack_documents(table, path).collect()}
    encoder = UnitEncoder(path)
    for i, text in enumerate(texts):
        ids = [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, at in enumerate(piece_starts(len(ids), 2048)):
            part = np.array(ids[max(0, at):at + 2048], dtype="<u4")
            row = rows.pop((i, piece))
            assert (row.start, row.length, row.ids_crc32) == (max(0, at), len(part), zlib.crc32(part.tobytes()))
    assert not rows


def test_lattice_sums_all_segmentations():
    pieces = [b" ", b" a", b"a", b"ab", b"b", b" ab", b"ba"]
    p = np.array([0.1, 0.2, 0.1, 0.15, 0.15, 0.2, 0.1])
    model = PieceModel(pieces, np.log(p))
    words = [b"ab", b"abab", b"b", b"aaaa"]

    def total(rest):
        return 1.0 if not rest else sum(x * total(rest[len(q):]) for q, x in zip(pieces, p) if rest.startswith(q))

    data = np.frombuffer(b"".join(words), dtype=np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(w) for w in words])])
    scores, expected = model.word_scores(data, offsets, np.ones(len(words)))
    assert np.allclose(np.exp(scores), [total(b" " + w) for w in words])
    lengths = np.array([len(x) for x in pieces])
    assert math.isclose((expected * lengths).sum(), sum(len(w) + 1 for w in words))


@pytest.mark.parametrize("size", [191, 192, 1000, 9000])
def test_long_words_are_summed_whole(size):
    rnd = random.Random(size)
    pieces = [b" ", b"a", b"b", b"ab", b"bba", b"\xc3\xa9", "bé".encode(), b"a" * 30]
    log_p = np.log([0.1, 0.2, 0.1, 0.2, 0.1, 0.1, 0.1, 0.1])
    word = "".join(rnd.choices(["a", "b", "é", "a" * 40], k=size)).encode()[:size].decode(errors="ignore").encode()
    spelled = b" " + word
    ahead = [0.0] + [-math.inf] * len(spelled)
    for j in range(1, len(ahead)):
        for piece, p in zip(pieces, log_p):
            if spelled[:j].endswith(piece):
                ahead[j] = np.logaddexp(ahead[j], ahead[j - len(piece)] + p)
    data = np.frombuffer(word + b"ab" + word, dtype=np.uint8)
    offsets = np.array([0, len(word), len(word) + 2, len(data)])
    scores, expected = PieceModel(pieces, log_p).word_scores(data, offsets, np.array([1.0, 0.0, 2.0]))
    assert np.allclose(scores[[0, 2]], ahead[-1])
    assert math.isclose(expected @ [len(x) for x in pieces], 3 * len(spelled), rel_tol=1e-6)


def test_word_and_end_probabilities_sum_to_one():
    spelled = np.log([0.5, 0.2, 0.2, 0.1])  # of every word there is; two of them were seen
    for counts, n_texts in ([7, 1, 0, 0], 3), ([0, 0, 0, 0], 5), ([0, 0, 0, 0], 0):
        n = np.array(counts)
        shares = WordShares(int(n.sum()) + n_texts, int((n > 0).sum()), 0.6)
        assert math.isclose(np.exp(shares.word(n, spelled)).sum() + math.exp(shares.end(n_texts)), 1)


def test_text_scores_match_plain_counts(spark):
    rnd = random.Random(8)
    texts = [" ".join(rnd.choices(["The", "cat", "sat", "mat", "café", f"n{k}"], k=30)) for k in range(60)] + ODD
    held = [k % 5 == 1 for k in range(len(texts))]
    table = spark.createDataFrame([(i, t, h) for i, (t, h) in enumerate(zip(texts, held))],
                                  "doc_id long, text string, test boolean")
    rows = {r.doc_id: r for r in score_texts(table, F.col("test"),
                                             os.path.join(TOKENIZERS, "piece_bpe_32k.model")).collect()}
    words = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for t in texts]
    counts = collections.Counter(w for own, h in zip(words, held) if not h for w in own)
    everything = sum(counts.values())
    below = everything + 0.5 * (len(counts) + 1)
    for i, own in enumerate(words):
        assert (rows[i].n_tokens, rows[i].n_known) == (len(own), sum(counts[w] > 0 for w in own))
        assert math.isclose(rows[i].base_score, sum(math.log10((counts[w] + 0.5) / below) for w in own))
        assert rows[i].train_tokens == everything and -1e5 < rows[i].score < 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(0)
    points = rng.standard_normal((600, 16)).round(3)
    points[300:500] = points[300]  # a third of the rows are equal
    rows = [(i, v.tolist()) for i, v in enumerate(points)]
    rows += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0, None] * 8), (904, [1.0, 2.0]),
             (905, [float("inf")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    for r in nearest_vectors(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r["rank"], r.score))
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    assert set(found) == set(range(0, 600, 50))
    for q, got in found.items():
        score = (unit @ unit[q]).round(12)
        want = [i for i in np.lexsort((np.arange(600), -score)) if i != q][:5]
        assert [i for i, _, _ in got] == want and [k for _, k, _ in got] == [1, 2, 3, 4, 5]
        assert np.allclose([s for _, _, s in got], score[want])
    assert nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_forest_finds_most_neighbours_among_some_of_the_vectors(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((150, 32))
    points = centres[rng.integers(0, 150, 6000)] + 0.4 * rng.standard_normal((6000, 32))
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    compared = [len(x) for x in PrefixForest(unit[:3000], 16).candidates(unit[:3000:50], 300)]
    assert max(compared) < 3000 and np.mean(compared) < 900
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)], "vec_id long, embedding array<double>")
    found = collections.defaultdict(set)
    for r in nearest_vectors(table, table.where("vec_id % 50 = 0"), trees=16, share=0.1, fewest=300,
                             shard_rows=3000, block_rows=50).collect():
        found[r.query_id].add(r.vec_id)
    hits = 0
    for q in range(0, 6000, 50):
        score = unit @ unit[q]
        score[q] = -2
        hits += len(found[q] & set(np.argsort(-score)[:5].tolist()))
    assert all(len(x) == 5 for x in found.values()) and hits >= 0.9 * 5 * 120


def test_revisits_find_the_latest_earlier_response(spark):
    rnd = random.Random(9)
    start = dt.datetime(2026, 1, 1)
    rows, expected = [], {}
    for i in range(400):  # a third of the records are of one address
        url = rnd.choice(["http://A.example/x#top", "http://a.example:80/x", *[f"http://b.example/{k}" for k in range(9)]])
        full = rnd.random() < 0.5
        tag = f'"{rnd.randint(0, 2)}"'
        rows.append((i, url, start + dt.timedelta(minutes=rnd.randint(0, 300)), 200 if full else 304,
                     {"ETag": tag, "Content-Length": str(i), "Date": str(i)}))
    same = {u: re.sub("#.*|:80", "", u.replace("A", "a")) for _, u, *_ in rows}
    for i, url, at, status, headers in rows:
        if status == 304:
            earlier = [(a, j, h) for j, u, a, s, h in rows if s == 200 and same[u] == same[url] and a < at]
            if not earlier:
                expected[i] = ("missing", None, str(i))
            else:
                _, j, theirs = max(earlier, key=lambda x: x[:2])
                ok = theirs["ETag"] == headers["ETag"]
                expected[i] = ("resolved" if ok else "changed", j, str(j if ok else i))
    rows += [(900, None, start, 304, None), (901, "http://b.example/1", None, 304, {}), (902, "x", start, 404, {})]
    expected |= {900: ("missing", None, None), 901: ("missing", None, None)}
    table = spark.createDataFrame(
        rows, "record_id long, url string, fetched_at timestamp, status int, headers map<string,string>")
    found = {r.record_id: (r.outcome, r.response_id, r.headers.get("content-length"))
             for r in resolve_revisits(table).collect()}
    assert found == expected
