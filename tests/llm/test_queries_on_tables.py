"""The operators as they are applied to a folder of tables, against short brute-force versions."""

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from weighyard.llm import queries

SPACED_WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def texts(spark, tables):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_license_phrases(spark, tables, texts):
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    expected = {}
    for key, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
        found = [(i, label) for i in range(len(words)) for p, label in phrases.items() if tuple(words[i:i + len(p)]) == p]
        starts = [i for i, _ in found]
        expected[key] = (len(words), len(found), min(starts, default=None), max(starts, default=None),
                         ",".join(sorted({label for _, label in found})))
    rows = queries.scanned_licenses(spark, tables).collect()
    assert {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows} == expected
    assert all(0 <= r.score <= 1 and set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) for r in rows)


def test_near_duplicate_classes(spark, tables, texts):
    sets, holders = {}, defaultdict(list)
    for key, text in texts.items():
        words = re.findall(SPACED_WORD, _lower(text))
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        for shingle in sets[key]:
            holders[shingle].append(key)
    root = {k: k for k in texts}

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in {(a, b) for keys in holders.values() for a in keys for b in keys if a < b}:
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((top(a), top(b)))
            root[high] = low
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in queries.near_duplicate_classes(spark, tables).collect()}
    assert got == {k: (len(sets[k]), top(k)) for k in texts}


def test_shards_hold_near_equal_bytes(spark, tables, texts):
    rows = queries.balanced_shards(spark, tables).collect()
    data = {k: (t or "").encode() for k, t in texts.items()}
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {k: (len(t) + 1, zlib.crc32(t)) for k, t in data.items()}
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    assert sorted(shards) == list(range(16)) and {(r.law, r.grown_shard) for r in rows} == {("bytes", None)}
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in shards.values())
    sizes = [sum(r.size for r in own) for own in shards.values()]
    assert max(sizes) - min(sizes) <= 2 * max(r.size for r in rows)


def test_mix_meets_the_targets(spark, tables, texts):
    sources = {r.doc_id: r.source for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "source").collect()}
    size = {k: len(re.findall(SPACED_WORD, t or "")) for k, t in texts.items()}
    total = Counter()
    for key, n in size.items():
        total[sources[key]] += n
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(total, key=lambda s: (s is None, (s or "").encode())))}
    target, open_, left = {}, set(total), 1.5 * sum(total.values())
    while open_:
        share = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * share > 2 * total[s]}
        target |= {s: 2.0 * total[s] for s in full} if full else {s: weights[s] * share for s in open_}
        left -= sum(target[s] for s in full)
        open_ = open_ - full if full else set()
    rows, taken = queries.balanced_mix(spark, tables).collect(), Counter()
    for r in rows:
        s = sources[r.doc_id]
        taken[s] += r.taken
        assert (r.size, r.source_size) == (size[r.doc_id], total[s]) and r.target == pytest.approx(target[s])
        assert r.taken in (0, r.size, 2 * r.size)
    assert len(rows) == len(texts) and all(abs(taken[s] - target[s]) <= 0.02 * target[s] + 20 for s in total)


def test_nearest_vectors(spark, tables):
    stored = spark.read.parquet(f"{tables}/embeddings.parquet")
    name = next(c for c, kind in stored.dtypes if kind.startswith("array"))
    vectors = {r.vec_id: np.array([np.nan if x is None else x for x in r[name]], float) for r in stored.collect() if r[name] is not None}
    vectors = {k: v for k, v in vectors.items() if np.isfinite(v).all() and v.any()}
    got = defaultdict(list)
    for r in queries.nearest_vectors(spark, tables).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.rank, r.vec_id, r.score))
    assert set(got) == {k for k in vectors if k % 100 == 0}
    found = wanted = 0
    for key, rows in got.items():
        near = sorted((float(np.sqrt(((v - vectors[key]) ** 2).sum())), k) for k, v in vectors.items() if k != key)
        distance = {k: d for d, k in near}
        assert [r[0] for r in rows] == list(range(1, min(10, len(near)) + 1))
        assert all(score == pytest.approx(distance[k], rel=1e-9, abs=1e-9) for _, k, score in rows)
        found += len({k for _, k, _ in rows} & {k for _, k in near[:10]})
        wanted += min(10, len(near))
    assert found >= 0.9 * wanted


def test_judged_pages(spark, tables):
    expected = {}
    for r in spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url").collect():
        host = path = ""
        if r.url and "://" in r.url:
            host, rest = re.match(r"([^/?#]*)(.*)", r.url.split("://", 1)[1], re.DOTALL).groups()
            host, path = _lower(host), re.match(r"[^?#]*", rest)[0]
        fitting = [(len(h + p), h + p, verdict) for h, p, verdict in queries.URL_RULES
                   if (host == h or host.endswith("." + h)) and path.startswith(p)]
        expected[r.page_id] = (host, path, *(max(fitting)[1:] if fitting else (None, "allow")))
    rows = queries.judged_pages(spark, tables).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows} == expected
