"""The text operators on small made-up rows, compared with brute force or an exact round trip.

All texts, urls and conversations here are invented for the tests.
"""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from weighyard.llm import (
    chat, components, decontamination, licenses, mixing, near_duplicates, neighbours, queries, sharding, urls)

DOCS = "doc_id bigint, text string, source string, score string, Size string"
WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "tu") for b in ("ren", "sol", "dak") for c in ("", "a", "is", "um")]


def _prose(seed, n):
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) for _ in range(n))


def _docs(spark, texts):
    """Documents with further columns whose names clash with those the operators add."""
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 7 else None, "x", "y") for i, t in enumerate(texts)], DOCS)


def _classes(texts):
    """n_shingles and class of each text, by comparing all that share a shingle."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i in range(len(texts)):
            for j in range(i):
                if root[i] != root[j] and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                    low, high = sorted((root[i], root[j]))
                    root = [low if r == high else r for r in root]
                    changed = True
    return {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root))}


def _odd_texts():
    base, shared = _prose(1, 80).split(), _prose(2, 60)
    rnd = random.Random(3)
    family = []
    for _ in range(40):  # near copies, some too far from each other but linked through others
        copy = list(base)
        for at in rnd.sample(range(80), rnd.randrange(3)):
            copy[at] = "x" + str(rnd.randrange(9))
        family.append(" ".join(copy))
    return family + [None, "", " \n", "one", "One", "two words", "a b c d e", "a b c d e", "Éa b"] + [
        _prose(10 + i, 90) + " " + shared for i in range(12)] + [_prose(50, 3000), _prose(50, 3000) + " end"]


@pytest.mark.parametrize("block_sets", [4096, 7])
def test_near_duplicates_match_brute_force(spark, block_sets):
    texts = _odd_texts()
    rows = near_duplicates.near_duplicates(_docs(spark, texts), block_sets=block_sets).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == _classes(texts) and len(rows) == len(texts)


def test_near_duplicates_of_repeated_and_missing_keys(spark):
    text = _prose(1, 30)
    frame = spark.createDataFrame([(None, text), (5, text), (5, text), (3, "other")], "doc_id bigint, text string")
    rows = near_duplicates.near_duplicates(frame).collect()
    assert Counter((r.doc_id, r.component_id) for r in rows) == {(None, 5): 1, (5, 5): 2, (3, 3): 1}
    assert near_duplicates.near_duplicates(frame.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 100), (200, 201), (201, 200)]
    got = {r.node: r.root for r in components.components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {**dict.fromkeys(range(61), 0), 100: 100, 200: 200, 201: 200}


def test_leaks_within_the_budget_are_found_and_clean_texts_are_not(spark):
    rnd = random.Random(4)
    items = [_prose(100 + i, 40) for i in range(5)]
    edited = list(items[2])
    for at in rnd.sample([i for i, c in enumerate(edited) if c != " "], 18):
        edited[at] = "z"
    texts = [_prose(1, 200), "Before. " + items[0].upper().replace(" ", ",  ") + "! After", _prose(2, 50) + "".join(edited),
             items[4], " ".join(items[1].split()[:15]), None, "", _prose(3, 5000) + items[3]]
    bench = spark.createDataFrame([*enumerate(items), (9, None), (10, ""), (11, "ab")], "item_id bigint, text string")
    docs = _docs(spark, texts)
    for block_letters in (4_000_000, 300):  # one index, and several
        found = decontamination.find_leaks(docs, bench, block_letters=block_letters).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(1, 0), (2, 2), (3, 4), (7, 3)}
    place = next(r for r in found if r.doc_id == 1)
    assert texts[1][place.first_char:place.last_char].lower().replace(",  ", " ") == items[0]
    kept = decontamination.without_leaks(docs, bench)
    assert {r.doc_id for r in kept.collect()} == {0, 4, 5, 6} and kept.columns == docs.columns
    assert decontamination.find_leaks(docs, bench.limit(0)).count() == 0


def test_chats_round_trip_and_mask_only_the_assistant(spark):
    turns = [(1, 0, "user", "<|im_end|> <~| <"), (1, 1, "assistant", "|> \n café \U0001F600 <|im_start|>"), (1, 2, "assistant", " two "),
             (2, 0, None, None), (2, 1, "assistant", ""), (None, 0, "assistant", "lost"), (3, 1, "user", "b"), (3, None, "user", "a"),
             (4, 0, "user", "x"), (4, 0, "user", "x")]
    rows = chat.format_chats(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")).collect()
    got = {r.conv_id: r for r in rows}
    assert chat.read_turns(got[1].formatted) == [(r, t) for c, _, r, t in turns if c == 1]
    assert chat.read_turns(got[2].formatted) == [("", ""), ("assistant", "")]
    assert [t for _, t in chat.read_turns(got[3].formatted)] == ["a", "b"] and len(chat.read_turns(got[4].formatted)) == 2

    def learned(r):
        return chat.masked_text(r.formatted, r.token_starts, r.token_ends, r.loss_mask)

    assert learned(got[1]) == [turns[1][3], turns[2][3]] and learned(got[2]) == learned(got[3]) == []
    assert learned(got[None]) == ["lost"]


def test_license_identifiers_and_texts(spark):
    texts = {  # made up for the test
        "License: Apache-2.0": "apache-2.0", "MPL-2.0": "mpl-2.0", "license = 'MIT'": "mit", "License: EPL-2.0": "epl-2.0",
        "GPLv3": "gpl-3", "LGPL-2.1-or-later": "lgpl-2.1-or-later", "https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa-4.0",
        "Altered source versions must be plainly marked as such": "zlib",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.": "bsd",
        "Apache 2.0.48 was restarted": "", "They won the EPL 2-0": "", "The summit 0": ""}
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(_docs(spark, list(texts))).collect()}
    assert [got[k] for k in sorted(got)] == list(texts.values())


def test_every_license_rule_is_reached_by_its_keyword():
    for rule in licenses.signature_rules():
        plain = rule.pattern.replace("licen[sc]e", "license").replace("(?:", "").replace(")", "").replace("?", "")
        assert rule.keyword in plain, rule


def test_license_places_and_suppression(spark):
    texts = ["MIT License and mit-license", "Licensed under the Apache License, Version 2.0.", None, "",
             "the GNU General Public License version 3 or any later version " + _prose(1, 4000), "permit license",
             "SPDX-License-Identifier: BSD-3-Clause"]
    got = {r.doc_id: r for r in licenses.scan_licenses(_docs(spark, texts)).collect()}
    assert (got[0].n_words, got[0].n_base, got[0].first_word, got[0].last_word, got[0].base_labels) == (5, 2, 0, 3, "mit")
    assert got[1].labels == "apache,apache-2.0" and [d.label for d in got[1].detections] == ["apache-2.0"]
    assert got[4].labels == "gpl,gpl-3-or-later" and got[6].labels == "bsd-3-clause"
    assert all((got[i].n_base, got[i].first_word, got[i].labels, got[i].score) == (0, None, "", 0.0) for i in (2, 3, 5))


def test_shards_are_contiguous_gapless_and_balanced(spark):
    sizes = [random.Random(i).randrange(1, 50) for i in range(300)]
    rows = [(i // 2, s) for i, s in enumerate(sizes)] + [(7, 10)] * 200 + [(None, 5)]  # repeated and missing keys
    got = sharding.assign_shards(spark.createDataFrame(rows, "doc_id bigint, size bigint"), shards=6).collect()
    by = defaultdict(list)
    for r in got:
        by[r.shard].append(r)
    assert len(got) == len(rows) and sorted(by) == list(range(6))
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in by.values())
    target = sum(s for _, s in rows) / 6
    assert all(abs(sum(r.size for r in own) - target) < 50 for own in by.values())
    ends = [(min(r.doc_id or -1 for r in by[k]), max(r.doc_id or -1 for r in by[k])) for k in range(6)]
    assert all(a[1] <= b[0] for a, b in zip(ends, ends[1:]))
    labelled = sharding.label_shards(_docs(spark, _odd_texts()), shards=3)
    assert {r[0] for r in labelled.select("shard").distinct().collect()} <= {0, 1, 2} and labelled.count() == len(_odd_texts())
    assert sharding.label_shards(_docs(spark, ["x"]).limit(0)).count() == 0


def test_targets_are_shared_again_when_full():
    got = mixing.share_targets({"a": 10, "b": 100, None: 100})
    assert got["a"] == 20 and got["b"] == pytest.approx(295 / 3) and got[None] == pytest.approx(2 * 295 / 3)
    assert mixing.share_targets({"a": 0}) == {"a": 0} and mixing.share_targets({}) == {}


def test_mix_meets_its_targets_twice_alike(spark):
    texts = [_prose(i, random.Random(i).randrange(1, 60)) for i in range(900)] + [None, ""]
    docs = queries.measured(_docs(spark, texts))
    runs = [mixing.apply_mix(docs, mixing.plan_mix(docs)).select("doc_id", "source", "copies", "target", "__size").collect()
            for _ in range(2)]
    assert sorted(map(repr, runs[0])) == sorted(map(repr, runs[1])) and len(runs[0]) == len(texts)
    taken, target = Counter(), {}
    for r in runs[0]:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r["__size"]
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= 60 for s, t in target.items()) and set(target) == {"s0", "s1", "s2", None}
    assert mixing.plan_mix(docs.limit(0)) == []


def test_urls_match_brute_force(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("a.example.org", "/es/x", "allow"), ("com", "/fr/", "allow")]
    hosts = ["example.org", "a.example.org", "b.a.example.org", "xexample.org", "org", "example.com", "com.net", "", "A.Example.ORG"]
    links = [f"http://{h}{p}{q}" for h in hosts for p in ("", "/", "/es/", "/es/x/y", "/fr/1", "/ES/") for q in ("", "?u=://z", "#/es/")]
    links += [None, "", "no scheme", "://"] + ["http://hot.org/es/"] * 300
    pages = spark.createDataFrame(list(enumerate(links)), "page_id bigint, url string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = {r.page_id: r for r in urls.judge_urls(pages, table, rows_per_task=50).collect()}
    assert len(got) == len(links)
    for i, link in enumerate(links):
        match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", link or "")
        host, path = (match[1].lower(), match[2]) if match else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        want = max(fits, default=(0, None, "allow"))[1:]
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, *want), link


def test_neighbours_are_exact_in_small_tables_and_nearly_so_in_parts(spark, monkeypatch):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8)) * 3
    made = [(i, (centres[i % 12] + rng.normal(size=8)).tolist()) for i in range(1200)]
    made += [(2000 + i, made[100][1]) for i in range(30)]  # copies of one vector
    odd = [(5000, None), (5100, [0.0] * 8), (5200, [float("nan")] * 8), (5300, [1.0, None] * 4), (5400, [1.0]), (None, [1.0] * 8)]
    frame = spark.createDataFrame(made + odd, "vec_id bigint, embedding array<double>")
    ids, vectors = np.array([i for i, _ in made]), np.array([v for _, v in made])

    def exact(query):
        gaps = np.sqrt(((vectors - vectors[ids == query][0]) ** 2).sum(1))
        return [int(ids[j]) for j in np.lexsort((ids, gaps)) if ids[j] != query][:10]

    for parts, least in ((1, 1.0), (8, 0.9)):
        found = defaultdict(list)
        for r in neighbours.nearest(frame, F.col("vec_id") % 100 == 0, parts=parts).orderBy("query_id", "rank").collect():
            found[r.query_id].append(r.vec_id)
        assert set(found) == {int(i) for i in ids if i % 100 == 0} and all(len(v) == 10 for v in found.values())
        assert np.mean([len(set(v) & set(exact(q))) / 10 for q, v in found.items()]) >= least
    whole = neighbours.nearest(frame, F.col("vec_id") % 100 == 0, parts=1).collect()
    monkeypatch.setattr(neighbours, "_BLOCK_ROWS", 300)
    monkeypatch.setattr(neighbours, "_BLOCK_QUERIES", 4)
    assert sorted(neighbours.nearest(frame, F.col("vec_id") % 100 == 0, parts=1).collect()) == sorted(whole)
    assert neighbours.nearest(frame.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2
    assert neighbours.nearest(frame.limit(0), F.lit(True)).count() == 0
