"""Exact and near copies, compared with plain searches over all pairs."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import xxhash

from callfunnel.llm import exact_dedup, simhash
from callfunnel.llm.components import components
from callfunnel.llm.hamming import VantageTree, spanning_links
from small_corpus import EXTRA, documents, grouped, odd_texts, sentence


def corpus():
    rnd = random.Random(1)
    texts = odd_texts(rnd) + [sentence(rnd, rnd.randint(1, 80)) for _ in range(60)]
    texts += [t.replace(" ", "\n  ") for t in texts[20:40]] + [texts[50]] * 30
    for base in texts[30:40]:  # near copies: one word more, or one changed
        texts += [sentence(rnd, 150) + " " + base, base + " end"]
        texts.append(texts[-2] + " end")
    ids = rnd.sample(range(1000), len(texts))
    return list(zip(ids, texts))


def expected_copies(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(i)
    return sorted((i, min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest())
                  for t, ids in groups.items() for i in ids)


def test_exact_copies(spark):
    rows = corpus()
    got = exact_dedup.copies(documents(spark, rows))
    assert sorted(map(tuple, got.collect())) == expected_copies(rows)


def test_colliding_keys_compare_texts(spark):
    rows = corpus()
    got = exact_dedup.copies(documents(spark, rows), bucket_bytes=500, key_bits=2)
    assert sorted(map(tuple, got.collect())) == expected_copies(rows)


def test_one_row_stays_for_each_text(spark):
    rows = corpus() + [(None, "no id"), (None, "no id"), (5000, "twice"), (5000, "twice")]
    stay = exact_dedup.without_copies(documents(spark, rows))
    expected = {x[0] for x in expected_copies(corpus()) if x[3]}
    assert sorted(map(str, (r.doc_id for r in stay.collect()))) == sorted(
        map(str, [*expected, None, 5000]))
    assert tuple(stay.first())[2:] == EXTRA


def plain_fingerprint(text):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies(spark):
    rows = corpus()
    prints = {i: plain_fingerprint(t) for i, t in rows}
    links = [(a, b) for a, b in combinations(prints, 2)
             if (prints[a] ^ prints[b]).bit_count() <= 3]
    groups = grouped(prints, links)
    got = simhash.near_duplicates(documents(spark, rows)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {
        i: (f"{prints[i]:016x}", groups[i]) for i in prints}
    stay = simhash.without_near_copies(documents(spark, rows)).collect()
    assert sorted(r.doc_id for r in stay) == sorted(set(groups.values()))


def test_empty_tables(spark):
    none = documents(spark, [(1, "a")]).where("doc_id > 1")
    for find in (exact_dedup.copies, exact_dedup.without_copies, simhash.near_duplicates,
                 simhash.without_near_copies):
        assert find(none).count() == 0


def test_components_of_chains_and_stars(spark):
    rnd = random.Random(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)]
    links += [(rnd.randint(300, 400), rnd.randint(300, 400)) for _ in range(60)]
    rnd.shuffle(links)
    nodes = {n for a, b in links if a != b for n in (a, b)}
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == sorted(grouped(nodes, [x for x in links if x[0] != x[1]])
                                             .items())


def test_split_trees_link_like_all_pairs():
    rnd = random.Random(3)
    points = {rnd.getrandbits(64) for _ in range(60)}
    for _ in range(400):
        points.add(rnd.choice(sorted(points)) ^ 1 << rnd.randrange(64) ^ 1 << rnd.randrange(64))
    nodes = sorted(points)
    near = [(a, b) for a in nodes for b in nodes if a < b and (a ^ b).bit_count() <= 3]
    fingerprints = np.array(nodes, "uint64")
    assert VantageTree(fingerprints, 8).points is None
    assert grouped(nodes, spanning_links(fingerprints, 3, leaf=8)) == grouped(nodes, near)
