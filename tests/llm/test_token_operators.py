"""Token files, infilling and token alignment, compared with encoding whole texts and with plain Python.

All texts here are invented for the tests.
"""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from weighyard.llm import infilling, perfect_hash, pieces, queries, token_alignment, token_files

ODD = [None, "", " ", "  ", "don't 'stop'S 'T x'", "É é́ a  b  c  d　 e", "<|endoftext|> abc<|startoftext|>x",
       "ΑΣ ΑΣ, ΣΑΣ.", "≮ ≮a a̸<", "123 4a5 ½²x", "漢字 かな。 x", "a\x1c b\x85 c\x0b d\re\r\n f", "word́, á!", "▁a b", "\n\nx\n \n y ",
       "\0a \0", "x" * 5000, "🙂🙃 ​ x", "tail  ", "a<P>b", "The road, the road. " * 300, "The road, the road. " * 300]
DOCS = "doc_id bigint, text string, key string, row string, Place string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """The odd texts in mixed order, with columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i * 7 % len(ODD), ODD[i * 7 % len(ODD)], "k", "r", "p") for i in range(len(ODD))], DOCS)


def _texts(spark, data_dir, folder="odd"):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").collect()}


def _tokenizer(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


# --- token files ----------------------------------------------------------------------------------------

def _expected_files(texts):
    tokenizer, at, rows = _tokenizer("word_bpe_49k.json"), 0, {}
    for key in sorted(texts):
        ids = np.array(tokenizer.encode(texts[key], add_special_tokens=False).ids + [1], "<u4")
        rows[key] = (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    return rows


def test_token_files_hold_the_ids_of_whole_texts(spark, odd_docs, scratch):
    token_files.write_token_files(odd_docs, f"{scratch}/ids")
    got = {r.key: (r.start, r.n_tokens, zlib.crc32(r.ids)) for r in token_files.read_documents(spark, f"{scratch}/ids").collect()}
    assert got == _expected_files({i: t or "" for i, t in enumerate(ODD)})


def test_encoded_documents_of_a_folder(spark, data_dir):
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in queries.encoded_documents(spark, f"{data_dir}/odd").collect()}
    assert got == _expected_files(_texts(spark, data_dir))


def test_token_files_of_repeated_keys_and_no_rows(spark, scratch):
    rows = [(None, "b"), (3, "x y"), (3, "x y"), (3, None), (None, None), (1, "a")]
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id bigint, text string"), f"{scratch}/some")
    got = sorted((r.start, r.key is not None, r.key, r.n_tokens) for r in token_files.read_documents(spark, f"{scratch}/some").collect())
    assert [k for _, _, k, _ in got] == [None, None, 1, 3, 3, 3]
    assert [s for s, *_ in got] == np.cumsum([0, *(n for *_, n in got)])[:-1].tolist()
    token_files.write_token_files(spark.createDataFrame([], "doc_id bigint, text string"), f"{scratch}/none")
    assert token_files.read_documents(spark, f"{scratch}/none").collect() == []


@pytest.mark.parametrize("first_symbol", [40_000, 70_000])
def test_pair_rules_restore_any_range(first_symbol):
    rng = np.random.default_rng(5)
    phrases = [rng.integers(0, first_symbol, 6) for _ in range(50)]
    ids = np.concatenate([phrases[i] for i in rng.integers(0, 50, 4000)] + [np.full(999, 7), rng.integers(0, first_symbol, 500)])
    rules, lengths, symbols = token_files.compress(ids, first_symbol)
    assert len(symbols) < len(ids) / 3 and lengths.max() >= 4
    width = symbols.itemsize // 2
    shard = token_files.Shard(first_symbol, rules.tobytes(), lengths.tobytes(), symbols.astype(f"<u{width}").tobytes(), width)
    for a, b in [(0, len(ids)), (5, 5), (17, 18), (1001, 20_003), (len(ids) - 700, len(ids))]:
        assert (shard.read(a, b) == ids[a:b]).all()
    assert len(token_files.compress(np.array([3]), first_symbol)[0]) == 0


# --- infilling ------------------------------------------------------------------------------------------

def _infilled(key, text):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(units[x:y]) for x, y in ((0, a), (a, b), (b, None)))
    if h4 % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_digests_of_a_folder(spark, data_dir):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    got = {r.doc_id: tuple(r)[1:] for r in queries.infilling_digests(spark, f"{data_dir}/odd").collect()}
    assert got == {k: (*(e := _infilled(k, t))[:4], digest(e[4]), digest(t)) for k, t in _texts(spark, data_dir).items()}


def test_infilled_texts_in_small_pieces(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(infilling, "PIECE_BYTES", 7)
    output = infilling.output_pieces(odd_docs)
    assert {r.key: r.text for r in infilling.whole_texts(output).collect()} == {
        i: _infilled(i, t or "")[4] for i, t in enumerate(ODD)}
    restored = infilling.whole_texts(infilling.restored_pieces(output)).collect()
    assert {r.key: r.text for r in restored} == {i: t or "" for i, t in enumerate(ODD)}


def test_infilling_keeps_repeated_and_null_keys_apart(spark):
    rows = [(1, "one two"), (1, "one two"), (None, "three"), (None, None)]
    output = infilling.output_pieces(spark.createDataFrame(rows, "doc_id bigint, text string"))
    texts = infilling.whole_texts(infilling.restored_pieces(output)).collect()
    assert sorted(((r.key or 0), r.text) for r in texts) == [(0, ""), (0, "three"), (1, "one two"), (1, "one two")]
    assert infilling.whole_texts(infilling.output_pieces(spark.createDataFrame([], "doc_id bigint, text string"))).count() == 0


# --- alignment ------------------------------------------------------------------------------------------

def _byte_alphabet():
    """The characters that stand for bytes in a byte-level vocabulary: printable ones for themselves, the others
    from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


def _alignments(texts):
    import sentencepiece

    a, b = _tokenizer("byte_bpe_50k.json"), sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    a.encode_special_tokens = True
    alphabet = _byte_alphabet()

    def groups(text):
        spelled_a = [(i, bytes(alphabet[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        spelled_b = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                     for i in b.encode(text)]
        if not text or any(b"".join(t for _, t in s) != (" " + text).encode() for s in (spelled_a, spelled_b)):
            return []
        ends = [dict(zip(np.cumsum([len(t) for _, t in s]).tolist(), range(1, len(s) + 1))) for s in (spelled_a, spelled_b)]
        shared = sorted(ends[0].keys() & ends[1].keys())
        cuts = [(0, 0), *((ends[0][e], ends[1][e]) for e in shared)]
        return [([i for i, _ in spelled_a[p:q]], [i for i, _ in spelled_b[r:s]]) for (p, r), (q, s) in zip(cuts, cuts[1:])]

    found = {k: groups(t or "") for k, t in texts.items()}
    counts, best = Counter(), defaultdict(int)
    for g in found.values():
        counts.update({(x, y) for p, q in g for x in p for y in q})
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    rows = {}
    for key, g in found.items():
        links = [(x, y) for p, q in g for x in p for y in q]
        named = ";".join(",".join(map(str, p)) + "|" + ",".join(map(str, q)) for p, q in g)
        rows[key] = (sum(len(p) for p, _ in g), sum(len(q) for _, q in g), len(g), len(links), sum(counts[k] == best[k[0]] for k in links),
                     sum(counts[k] for k in links), hashlib.sha256(named.encode()).hexdigest() if g else "")
    return rows


@pytest.mark.parametrize("most_pairs", [token_alignment.MOST_PAIRS, 40])
def test_alignment_of_odd_texts(odd_docs, most_pairs):
    got = {r[0]: tuple(r)[1:] for r in token_alignment.align_tokens(odd_docs, most_pairs=most_pairs).collect()}
    assert got == _alignments(dict(enumerate(ODD)))


def test_aligned_documents_of_a_folder(spark, data_dir):
    got = {r[0]: tuple(r)[1:] for r in queries.aligned_documents(spark, f"{data_dir}/odd").collect()}
    assert got == _alignments(_texts(spark, data_dir))


def test_alignment_without_rows_or_texts(spark):
    none = spark.createDataFrame([(1, None), (None, "")], "doc_id bigint, text string")
    assert token_alignment.align_tokens(none.limit(0)).collect() == []
    assert {tuple(r) for r in token_alignment.align_tokens(none).collect()} == {(1, 0, 0, 0, 0, 0, 0, ""), (None, 0, 0, 0, 0, 0, 0, "")}


def test_perfect_hash_numbers_every_key_once(spark):
    keys = spark.range(0, 150_000, 3).selectExpr("id * id AS pair").union(spark.sql("SELECT 9L UNION ALL SELECT 9L UNION ALL SELECT NULL"))
    numbers = perfect_hash.perfect_hash(keys, "pair", 50_000)
    assert sorted(numbers(np.arange(0, 150_000, 3) ** 2)) == list(range(50_000))


def test_pieces_join_to_the_texts_and_the_memo_starts_anew():
    texts = pa.array([t for t in ODD for _ in range(2)])[1:]
    cut, firsts = pieces.cut(texts, pieces.cutting_places())
    assert ["".join(cut[int(a):int(b)].to_pylist()) for a, b in zip(firsts, firsts[1:])] == [t or "" for t in texts.to_pylist()]
    memo = pieces.Memo(lambda new: [pa.array([len(p) for p in new])], most=3)
    for _ in range(3):
        rows = memo.rows(cut)
        assert np.asarray(memo.columns[0])[rows].tolist() == [len(p) for p in cut.to_pylist()]
        assert len(memo.columns[0]) == len(set(cut.to_pylist()))
