"""Corpus operators against brute-force versions on rows made up here."""

import base64
import hashlib
import json
import os
import random
import re
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from personyear.llm import (embeddings, fingerprints, languages, mixing, ngram_join, packing, pieces, queries, secrets, sentences, tokens,
                            urls)
from personyear.llm.components import connected_components
from personyear.llm.pieces import PieceTokenizer
from personyear.llm.urls import HostRule

SCHEMA = "doc_id long, text string, lang string, source string, size string, id string"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: plain, near copies, exact copies, odd ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6)))
    base = [[word() for _ in range(rng.randint(3, 90))] for _ in range(25)]
    out = [" ".join(b) for b in base]
    for b in base:
        for edits in (1, 3, 8):
            c = list(b)
            for _ in range(edits):
                c[rng.randrange(len(c))] = word()
            out.append(" ".join(c))
    return out + [out[0], out[0].upper(), "", None, "  \n", "one", "one two", "ONE  two", "x y z q", "x y z q r", "x " * 3000, "é中 ß"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns have names that the operators use themselves.
    rows = [(i, t, "en" if i % 7 else None, None if i % 5 == 0 else f"s{i % 3}", "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).cache()


def roots(nodes, links):
    group = {n: n for n in nodes}
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = {n: low if g == high else g for n, g in group.items()}
    return group


def test_components(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 440)] + [(7, 7)]
    df = spark.createDataFrame([*links, (None, 3)], "a long, b long")
    want = roots({n for a, b in links for n in (a, b)}, links)
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {n: want[n] for a, b in links if a != b for n in (a, b)}
    assert connected_components(df.limit(0)).count() == 0


def test_secret_patterns_and_structure():
    # All credentials here are made up for the test.
    key = bytes([0x30, 0x2E, 0x02, 0x01, 0x00, 0x30, 0x05, 0x06, 0x03, 0x2B, 0x65, 0x70, 0x04, 0x22, 0x04, 0x20]) + bytes(range(160, 192))
    pem = base64.b64encode(key).decode()
    head = base64.urlsafe_b64encode(json.dumps({"alg": "HS256"}).encode()).decode().rstrip("=")
    fake = base64.urlsafe_b64encode(b'{"a":1}').decode().rstrip("=")
    text = f"é PassWord = 'abcdefghijkl' AKIA{'B' * 14} {'0a' * 8} {pem} {key.hex().upper()} {head}.e30.c2ln {fake}.e30.c2ln"
    found = secrets.find_secrets(text)
    assert [k for k, _, _ in found] == ["assign", "access", "hex", "der", "der", "jwt"]
    assert text[found[0][1]:found[0][2]] == "PassWord = 'abcdefghijkl"
    assert text[found[3][1]:found[3][2]] == pem
    assert secrets.find_secrets("password=short AKIAABC paſſword=abcdefghijkl") == []
    assert not secrets.is_der_key(key[:-1]) and not secrets.is_der_key(b"")
    assert secrets.redact("a token=abcdefghijkl b", secrets.find_secrets("a token=abcdefghijkl b")) == "a [SECRET] b"


def test_wrapped_keys_are_found_whole():
    # All keys here are made up for the test.
    item = lambda tag, data: bytes([tag, 0x82, *len(data).to_bytes(2, "big")]) + data
    field = lambda data: len(data).to_bytes(4, "big") + data
    octets = lambda n: random.Random(n).randbytes(n)
    short = bytes.fromhex("302e020100300506032b657004220420") + octets(32)  # its base64 has no padding
    keys = [("der", short)]
    keys += [("der", item(0x30, b"\x02\x01\x00" + item(0x02, octets(n)))) for n in (256, 257, 258)]
    keys += [("openssh", b"openssh-key-v1\0" + field(b"none") * 2 + field(b"") + b"\0\0\0\1" + field(octets(51)) + field(octets(n)))
             for n in (136, 144, 152)]
    for kind, key in keys:
        code = base64.b64encode(key).decode()
        for width in (64, 70, 76, 5000):
            lines = [code[i:i + width] for i in range(0, len(code), width)]
            for gap in ("\n", "\r\n", "\n    ", "\n\t", r"\n", r"\r\n", r"\\n"):
                for after in (gap + "-----END", "\nwords that follow", "\n" + base64.b64encode(short).decode()):
                    text = f"key: -----BEGIN-----{gap}{gap.join(lines)}"
                    start = text.index(gap) + len(gap)
                    assert secrets.find_secrets(text + after)[0] == (kind, start, len(text))
                assert len(secrets.find_secrets(text + after)) == 2
    assert secrets.find_secrets(base64.b64encode(short[:-1]).decode()) == []


def test_secret_scan_rows(docs, texts):
    got = {r.doc_id: r for r in secrets.scan_secrets(docs).collect()}
    assert len(got) == len(texts) and all(r.spans == "" for r in got.values())
    assert secrets.scan_secrets(docs.limit(0)).count() == 0


def test_mix_reaches_targets(docs, texts):
    got = mixing.mix_sources(docs, mixing.cycled_weights(docs)).collect()
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(texts)}
    assert {r.doc_id: r["size"] for r in got} == size
    assert sum({r.target for r in got}) == pytest.approx(1.5 * sum(size.values()))
    for target in {r.target for r in got}:
        mine = [r for r in got if r.target == target]
        assert abs(sum(r.taken for r in mine) - target) <= max(r["size"] for r in mine)
        assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in mine)
    again = mixing.mix_sources(docs.repartition(3), mixing.cycled_weights(docs)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_the_tokenizer(name):
    rng = random.Random(2)
    parts = ["a", "the", " ", " ", "\n", "\t", "'s", "É", "ß", ",", "._", "19", "中", "\xa0", "İ", "Σ", "́", "<|endoftext|>", "²", "\x85"]
    rows = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(4000)]
    whole = Tokenizer.from_file(tokenizer(name))
    ids, sizes = PieceTokenizer(tokenizer(name)).encode(pa.array(rows))
    assert [p.tolist() for p in np.split(ids, np.cumsum(sizes)[:-1])] == [e.ids for e in whole.encode_batch(rows, add_special_tokens=False)]


def test_each_new_word_is_encoded_once_and_with_others(monkeypatch):
    monkeypatch.setattr(pieces, "CACHED", 8)
    fast = PieceTokenizer(tokenizer("byte_bpe_50k.json"))
    whole, sent = fast.tokenizer, []
    fast.tokenizer = SimpleNamespace(encode_batch_fast=lambda texts, **kw: sent.extend(texts) or whole.encode_batch_fast(texts, **kw))
    for row in ("x one two.\nTwo three, it's", "x one five six", "x one seven"):
        assert fast.encode(pa.array([row]))[0].tolist() == whole.encode(row, add_special_tokens=False).ids
    # More than 8 values were known before the last text, so only those met twice were kept.
    assert sent == [" x one two.\nTwo three it's", "x", "", ",", " five six", " seven"]


def test_shard_answers_like_an_array():
    rng = np.random.default_rng(3)
    ids = rng.integers(0, 40, 5000).astype(np.uint32)
    shard = tokens.TokenShard.load(tokens.TokenShard.build(ids, [2000, 3000]).dump())
    assert (shard.ids() == ids).all() and shard.lengths.tolist() == [2000, 3000]
    for token in (0, 7, 39, 63, 1000):
        places = np.flatnonzero(ids == token)
        assert shard.count(token) == len(places) and shard.count(token, 1234) == (places < 1234).sum()
        assert [shard.select(token, n) for n in range(0, len(places), 40)] == places[::40].tolist()
    assert [shard.token(i) for i in range(0, 5000, 501)] == ids[::501].tolist()


def test_token_store_round_trip(spark, docs, texts, workdir):
    path = f"{workdir}/store"
    tokens.write_token_store(docs, path, tokenizer("byte_bpe_50k.json"), end_id=2, shard_tokens=500)
    whole, at = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), 0
    want, place = {}, []
    for i, t in enumerate(texts):
        ids = np.array([*whole.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        want[i] = (at, len(ids), zlib.crc32(ids.tobytes()))
        place += [(i, p) for p in np.flatnonzero(ids == ids[0]).tolist()] if i == 30 else []
        first, at = (ids[0] if i == 30 else None) or (first if i > 30 else None), at + len(ids)
    assert {r[0]: tuple(r)[1:] for r in tokens.read_documents(spark, path).collect()} == want
    found = {(r.doc_id, r.place) for r in tokens.find_token(spark, path, int(first)).collect()}
    assert set(place) <= found


def test_packing_is_gapless_and_full(docs, texts):
    got = packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), end_id=0, capacity=packing.Capacity(64, 16, 64 * 64)).toPandas()
    whole = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    for r in got.itertuples():
        ids = np.array([*whole.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
        assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) and r.start == 64 * r.piece
    for _, s in got.sort_values("offset").groupby("sequence_id"):
        assert (s["offset"] == s["length"].cumsum() - s["length"]).all() and s["length"].sum() <= 64 and len(s) <= 16
    assert got["sequence_id"].nunique() <= 1.1 * got["length"].sum() / 64 + 1
    for rule in ("norm", "dot"):
        bins, _ = packing.best_fit(np.array([5, 5, 4, 4, 1, 1]), packing.Capacity(10, 3, 100), rule)
        assert np.bincount(bins, [5, 5, 4, 4, 1, 1]).max() <= 10 and np.bincount(bins).max() <= 3


def test_empty_documents_fill_a_sequence(spark, workdir):
    spark.range(2048).selectExpr("id as doc_id", "'' as text").write.parquet(f"{workdir}/documents.parquet")
    assert queries.sequence_packing(spark, workdir).select("sequence_id").distinct().count() == 1


def test_fingerprints_follow_order(spark):
    rng = random.Random(4)
    words = [str(rng.random()) for _ in range(400)]
    moved = words[200:] + words[:200]
    edited = words[:300] + [str(rng.random()) for _ in range(100)]
    mixed = rng.sample(words, 400)
    rows = [(i, " ".join(w)) for i, w in enumerate([words, words, edited, moved, mixed, ["a"] * 50, ["a"] * 60, []])]
    prints = spark.createDataFrame(rows, "i int, t string").select("i", fingerprints.order_minhash(F.col("t")).alias("p"))
    near = {(r.i, r.j): r.n for r in prints.alias("a").join(prints.alias("b"), F.lit(True)).select(
        F.col("a.i"), F.col("b.i").alias("j"), fingerprints.likeness(F.col("a.p"), F.col("b.p")).alias("n")).collect()}
    assert near[0, 1] == near[7, 7] == 1 and near[0, 4] == 0 == near[0, 7]
    assert 0.2 < near[0, 2] < 0.9 and 0 < near[0, 3] < 1 and near[5, 6] < 1


def test_edit_comparison_covers_every_block(docs, texts):
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(docs, block=8).collect()}
    full = [t or "" for t in texts]
    for i, t in enumerate(full):
        after, cut = full[i - 1], len(t) // 3
        edited = t[:len(t) - cut] + after[:cut]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got[i].n_chars == len(t)


def test_url_rules_and_aliases(spark):
    pages = spark.createDataFrame([
        (1, "https://bad.com/x?utm_source=a", ""), (2, "http://other.net/y/", '<link rel="canonical" href="http://BAD.com/x">'),
        (3, "http://third.net/", '<meta http-equiv="refresh" content="0; url=http://other.net/y">'), (4, "http://ok.bad.com/x/1", ""),
        (5, "http://fourth.net/", '<link href="http://third.net" rel=canonical><meta property="og:url" content="http://ok.bad.com/x/1">'),
        (6, None, None), (7, "no-scheme", None), (8, "http://notbad.com/x#f", "")], "page_id long, url string, html string")
    rules = [HostRule("bad.com", "/", "block"), HostRule("bad.com", "/x/", "allow")]
    judge = lambda p: {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(p, urls.page_links(p), rules).collect()}
    got = judge(pages)
    assert got[1] == ("bad.com", "/x", "bad.com/", "block") and got[4] == ("ok.bad.com", "/x/1", "bad.com/x/", "allow")
    assert got[2][3] == got[3][3] == got[5][3] == "allow"  # an alias of theirs is explicitly allowed
    assert got[6] == ("", "", None, "allow") == got[7] and got[8][2] is None
    assert {k: v[3] for k, v in judge(pages.where("page_id <> 5")).items() if k in (2, 3)} == {2: "block", 3: "block"}


def test_url_links_from_elsewhere_and_relative(spark):
    rules = [HostRule("bad.com", "/", "block")]
    pages = spark.createDataFrame([
        (1, "http://a.net/x/y?q", '<link rel="canonical" href="//bad.com/1">'), (2, "http://b.net/x/y", '<link rel=canonical href="../z">'),
        (3, "http://c.net/", '<base href="http://bad.com/d/"><meta http-equiv="refresh" content="0; url=e">'),
        (4, "http://d.net/", '<link rel="canonical" href="mailto:a"><meta property="og:url" content="/home">'),
        (5, "http://e.net/", ""), (6, "no-scheme", '<link rel="canonical" href="http://bad.com/">'), (7, None, "")],
        "page_id long, url string, html string")
    found = urls.page_links(pages)
    assert {r.from_url: r.to_url for r in found.collect()} == {
        "http://a.net/x/y?q": "http://bad.com/1", "http://b.net/x/y": "http://b.net/z", "http://c.net/": "http://bad.com/d/e",
        "http://d.net/": "http://d.net/home", "no-scheme": "http://bad.com/"}
    redirects = spark.createDataFrame([("http://bad.com/old", "http://e.net")], "from_url string, to_url string")
    got = {r.page_id: r.verdict for r in urls.judge_urls(pages, found.unionByName(redirects), rules).collect()}
    assert got == {1: "block", 2: "allow", 3: "block", 4: "allow", 5: "block", 6: "allow", 7: "allow"}


def test_embeddings_match_all_pairs(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(30, 12))
    x = np.concatenate([base, base + rng.normal(scale=0.12, size=base.shape), base[:5], 3 * base[:5]])
    rows = [(i, v.tolist(), i % 30 % 2) for i, v in enumerate(x)]
    odd = [(90, None, 1), (91, [0.0] * 12, 1), (92, [float("nan")] * 12, 1), (93, base[0].tolist(), None), (94, [1.0, None], 0), (95, [], 0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: tuple(r)[1:] for r in embeddings.dedup_embeddings(df, tile=16).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    links = [(i, j) for i in range(len(x)) for j in range(i) if rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= 0.98]
    group = roots(range(len(x)), links)
    assert links and got == {i: (sum(i in p for p in links), group[i], group[i] == i) for i in range(len(x))} | {
        i: (0, i, True) for i in range(90, 96)}


def test_similar_documents_match_all_pairs(docs, texts, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 3)  # several blocks in a family
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    group = roots(range(len(texts)), links)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.join_similar(docs).collect()}
    assert len(links) >= 20 and got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert ngram_join.join_similar(docs.limit(0)).count() == 0


def test_similar_sets_share_enough_signatures():
    rng, similarity = np.random.default_rng(7), ngram_join.Similarity(80)
    for size in [*range(4, 40), 170, 900]:
        a = np.sort(rng.integers(0, 2**63, size).astype(np.uint64))
        drop = int(0.2 * size)  # the rest is exactly a fifth smaller, or less
        b = np.sort(rng.permutation(a)[drop:])
        if len(b) >= 4 and similarity.matches(a, b):
            mine, other = ({t: (n, set(s.tolist())) for t, n, s in similarity.signatures(x)} for x in (a, b))
            shared = [(len(mine[t][1] & other[t][1]), max(mine[t][0], other[t][0])) for t in mine.keys() & other.keys()]
            assert any(common >= need > 0 for common, need in shared)


def test_sets_with_exchanged_members_share_enough_signatures():
    rng, similarity = np.random.default_rng(8), ngram_join.Similarity(80)
    for size in [*range(9, 60), 300, 2000] * 4:
        a = np.sort(rng.integers(0, 2**63, size).astype(np.uint64))
        swap = size // 9  # as many as leave the similarity at 0.8 or more
        b = np.sort(np.concatenate([rng.permutation(a)[swap:], rng.integers(0, 2**63, swap).astype(np.uint64)]))
        assert similarity.matches(a, b)
        mine, other = ({t: (n, s) for t, n, s in similarity.signatures(x)} for x in (a, b))
        assert all(len(np.unique(s)) == len(s) for _, s in mine.values())
        assert any(len(np.intersect1d(mine[t][1], other[t][1])) >= max(mine[t][0], other[t][0]) > 0 for t in mine.keys() & other.keys())


def test_repeated_passages(spark):
    passage = "One two three four five six seven eight. Nine ten eleven twelve thirteen fourteen. " * 1
    passage += "Fifteen sixteen seventeen eighteen nineteen. Twenty and one more and yet another one here."
    own = [f"Start {c} is its own sentence. " for c in "abcd"]
    rows = [(3, own[0] + passage), (1, own[1] + passage + "\nThe end."), (2, own[2] + passage.upper()), (4, own[3]), (5, None), (6, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in sentences.remove_repeated_spans(df, min_words=20).collect()}
    assert got[1].n_removed == 0 and got[1].text == rows[1][1] and got[4].text == own[3]
    assert got[3].text == own[0] and got[2].text == own[2] and got[5].text is None and got[6].n_sentences == 0
    assert "".join(sentences.split_sentences(" a.b! c?\n\n d")) == " a.b! c?\n\n d"


def test_repeated_passages_go_to_their_last_sentence(spark):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n)) + ". "
    for sizes in ([30, 24], [24, 30], [24, 30, 24], [10, 10, 10], [3, 40, 2, 2], [25]):
        passage = "".join(words(f"p{k}x", n) for k, n in enumerate(sizes))
        rows = [(i, words(f"before{i}x", 9) + passage + words(f"after{i}x", after)) for i, after in enumerate((9, 40, 9))]
        rows.append((3, passage))  # ends with the text
        got = {r.doc_id: r.text for r in sentences.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
        assert got == {i: t if i == 0 else t.replace(passage, "") for i, t in rows}


def test_repeated_passages_without_spaces(spark):
    # Made-up strings of letters, not sentences of these languages.
    letters = lambda first, n: "".join(chr(first + i) for i in range(n))
    for base, stop in ((0x4E00, "。"), (0x3041, "！」"), (0x0E01, " ")):
        passage = letters(base, 20) + stop + letters(base + 5, 12) + stop
        rows = [(i, letters(base + 20 + i, 9) + stop + passage + letters(base + 30 + i, 9)) for i in range(2)]
        got = {r.doc_id: r.text for r in sentences.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
        assert got == {0: rows[0][1], 1: rows[1][1].replace(passage, "")}


def test_languages(spark):
    # Invented words; each language has its own letters and common words.
    rng, rows = random.Random(8), []
    common = {"aa": ["the", "of", "and"], "bb": ["der", "und", "ist"]}
    letters = {"aa": "aeiotn", "bb": "uzkräß"}
    for i in range(200):
        lang = "aa" if i % 2 else "bb"
        rows.append((i, " ".join(rng.choice([*common[lang], "".join(rng.choices(letters[lang], k=6))]) for _ in range(20)), lang))
    df = spark.createDataFrame([*rows, (500, None, "aa"), (501, "12 !?", "bb"), (502, "中文", None)], "doc_id long, text string, lang string")
    held_out = languages.in_fold(F.col("doc_id"))
    model = languages.fit_languages(df.where(~held_out))
    got = {r.doc_id: r for r in languages.identify_languages(df, model).collect()}
    assert np.mean([got[i].lang_pred == lang for i, _, lang in rows]) > 0.98
    assert got[500].lang_pred == got[501].lang_pred == "und" and got[502].lang_pred in common
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.doc_id for r in languages.keep_identified(df, model).collect()} >= {i for i, _, _ in rows}
    none = languages.identify_languages(df, languages.fit_languages(df.limit(0))).collect()
    assert {r.lang_pred for r in none} == {"und"}


def test_large_ids_beside_a_null_one(spark):
    """Ids that floating-point numbers can't hold stay as they are."""
    big = (1 << 62) + 1
    text = "One two three four five six seven. " * 5
    table = spark.createDataFrame([(big, text), (None, "x"), (3, text)], "doc_id long, text string").coalesce(1)
    for found in (secrets.scan_secrets(table), sentences.remove_repeated_spans(table),
                  packing.pack_documents(table, tokenizer("word_bpe_49k.json"), end_id=0), fingerprints.compare_with_edits(table)):
        assert {r["doc_id"] for r in found.collect()} == {big, None, 3}


def test_returned_fingerprints_can_be_compared(docs):
    rows = fingerprints.compare_with_edits(docs).collect()
    for r in rows:
        assert abs(fingerprints.text_likeness(r["fingerprint"], r["edited_fingerprint"]) - r["near_edited"]) < 1e-12
    following = sorted((r for r in rows), key=lambda r: -r["doc_id"])
    for a, b in zip(following, following[1:]):
        assert abs(fingerprints.text_likeness(a["fingerprint"], b["fingerprint"]) - a["near_next"]) < 1e-12
