"""Near-duplicates, shards and benchmark leaks against brute force on small tables."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from logsift.llm import decontamination, sharding, simhash
from logsift.llm.components import connected_components

DOCS = "doc_id BIGINT, text STRING, component STRING, fingerprint STRING"


def brute_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints, distance):
    """Smallest id reachable over links of at most ``distance`` bits."""
    label = dict.fromkeys(prints)
    for start in sorted(prints):
        stack = [start] if label[start] is None else []
        while stack:
            at = stack.pop()
            label[at] = start
            stack += [i for i in prints if label[i] is None and (prints[i] ^ prints[at]).bit_count() <= distance]
    return label


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("Red fox über the lazy dog runs far".split(), k=rng.randint(1, 60))) for _ in range(60)]
    texts += [t + " far" for t in texts[:30]] + texts[:10] + [None, "", " \n ", "one", "A b", "a\tb", "x " * 40_000]
    df = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in simhash.near_duplicates(df).collect()}
    prints = {i: brute_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == brute_components(prints, 2)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_cover_every_distance(spark, distance):
    rng = random.Random(distance)
    prints = {}
    for i in range(120):
        base = rng.getrandbits(64) if i % 4 == 0 else prints[i - 1]
        prints[i] = base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4)))
    signed = sorted({p - 2**64 if p >> 63 else p for p in prints.values()})
    df = spark.createDataFrame([(p,) for p in signed], "fingerprint BIGINT")
    groups = {r.node % 2**64: r.component for r in connected_components(simhash.near_links(df, distance)).collect()}
    found, wanted = defaultdict(set), defaultdict(set)
    for i, label in brute_components(prints, distance).items():
        wanted[label].add(prints[i])
        found[groups.get(prints[i], prints[i])].add(prints[i])
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, wanted.values()))


def test_components_of_a_chain_a_star_and_nothing(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    df = spark.createDataFrame(links, "a BIGINT, b BIGINT")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}
    assert connected_components(df.limit(0)).count() == 0


def brute_capacity(sizes, shards):
    """Smallest possible largest part of an ordered list, by trying every cut."""
    if shards == 1 or len(sizes) < 2:
        return sum(sizes)
    return min(max(sum(sizes[:i]), brute_capacity(sizes[i:], shards - 1)) for i in range(len(sizes) + 1))


def test_cuts_reach_the_smallest_maximum():
    rng = random.Random(1)
    for _ in range(40):
        sizes = np.array([rng.choice([0, 1, 3, 9, 40]) for _ in range(rng.randint(1, 9))])
        shards = rng.randint(1, 4)
        cuts = sharding.balanced_cuts(sizes, shards)
        parts = np.split(sizes, cuts)
        assert len(parts) == shards and max(p.sum() for p in parts) == brute_capacity(sizes.tolist(), shards)


def test_shards_keep_equal_texts_together(spark):
    texts = [f"text {i % 70}" for i in range(400)] + [None, "", None]
    df = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)
    rows = sharding.assign_shards(df, 5).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    slots, homes = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        homes[texts[r.doc_id] or ""].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    assert sharding.assign_shards(df.limit(0), 5).count() == 0


def test_leaks_are_found_and_clean_documents_left_alone(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    items = [[word() for _ in range(n)] for n in (15, 30, 59, 3)]
    benchmark = [(i, " ".join(w)) for i, w in enumerate(items)] + [(9, None)]
    filler = lambda n: " ".join(word() for _ in range(n))
    changed = [*items[2][:30], "changed", *items[2][31:]]
    docs = [
        (1, f"{filler(50)} {', '.join(items[0]).upper()}! {filler(9)}", "", ""),
        (2, f"{filler(7)} {' '.join(changed)} {' '.join(items[1])}", "", ""),
        (3, filler(400) + " " + " ".join(items[1][:12]), "", ""),
        (4, " ".join(items[3]), "", ""), (5, None, "", ""), (6, "", "", ""),
    ]
    found = decontamination.find_leaks(
        spark.createDataFrame(docs, DOCS),
        spark.createDataFrame(benchmark, "item_id BIGINT, text STRING"),
        items_per_pass=2,
    ).collect()
    assert sorted((r.doc_id, r.item_id, r.start_word) for r in found) == [(1, 0, 50), (2, 1, 66), (2, 2, 7)]
    assert {r.similarity for r in found if r.item_id == 2} == {50 / 60}


def test_every_window_that_reaches_the_similarity_is_found(spark):
    rng = random.Random(11)
    shingles = lambda words: Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))

    def similarity(a, b):
        shared = (shingles(a) & shingles(b)).total()
        return shared / (shingles(a).total() + shingles(b).total() - shared)

    items = [rng.choices([f"w{i}" for i in range(5000)], k=rng.choice([15, 40, 300])) for _ in range(200)]
    items += [["a"] * 9 + ["b"] * 9, ["a", "b"] * 10]
    docs = []
    for words in items:
        # The last words are replaced for as long as the similarity stays at 0.8.
        kept = next(n for n in range(len(words) * 4 // 5, len(words)) if similarity(words[:n] + ["new"] * (len(words) - n), words) >= 0.8)
        docs.append(["x"] * 3 + words[:kept] + ["new"] * (len(words) - kept) + ["a"] * 12)
    found = decontamination.find_leaks(
        spark.createDataFrame([(i, " ".join(w), "", "") for i, w in enumerate(docs)], DOCS),
        spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id BIGINT, text STRING"),
    ).collect()
    got = {(r.doc_id, r.item_id): (r.similarity, -r.start_word) for r in found}
    for i, (doc, words) in enumerate(zip(docs, items)):
        assert got[i, i] == max((similarity(doc[s : s + len(words)], words), -s) for s in range(len(doc) - len(words) + 1))


def test_documents_shorter_than_the_passage_are_compared_whole(spark):
    words = [f"w{i}" for i in range(50)]
    docs = [(1, " ".join(words[:-1]), "", ""), (2, " ".join(words[1:-1]), "", ""), (3, " ".join(words[:40]), "", ""), (4, "w0 w1", "", "")]
    benchmark = spark.createDataFrame([(7, " ".join(words))], "item_id BIGINT, text STRING")
    found = decontamination.find_leaks(spark.createDataFrame(docs, DOCS), benchmark).collect()
    assert sorted(map(tuple, found)) == [(1, 7, 0, 49, 45 / 46), (2, 7, 0, 48, 44 / 46)]


@pytest.mark.parametrize("radius", [0, 7, 15, 23])
def test_fingerprint_blocks_return_everything_within_the_radius(radius):
    rng = np.random.default_rng(radius)
    held = rng.integers(0, 2**64, 300, np.uint64)
    asked = held[:40].copy()
    for bit in range(radius):
        # Flips different bits of each fingerprint, so the last ones lie just within the radius.
        asked ^= np.uint64(1) << ((np.arange(40, dtype=np.uint64) * np.uint64(5) + np.uint64(bit * 11)) % np.uint64(64))
    index = decontamination.FingerprintIndex(np.arange(300) + 1000, held, radius)
    for one in asked:
        near = [1000 + i for i, other in enumerate(held) if (int(one) ^ int(other)).bit_count() <= radius]
        assert near and index.within_radius(np.array([one])).tolist() == near
    assert len(index.within_radius(np.empty(0, np.uint64))) == 0


@pytest.mark.parametrize("length, cases", [(9, 500), (50, 500), (400, 200)])
def test_fingerprints_lose_no_passage_at_the_similarity_limit(length, cases):
    rng = random.Random(length)
    items = [(i, " ".join(f"w{rng.randrange(20000)}" for _ in range(length))) for i in range(cases)]
    index = decontamination.PassageIndex(items, 5, 0.8, 23)
    shingles = length - 4
    changed = max(n for n in range(shingles) if (shingles - n) / (shingles + n) >= 0.8)
    for i, text in items:
        doc = ["x"] * 5 + text.split()[: length - changed] + ["new"] * (changed + 5)
        assert [m[0] for m in index.matches(doc)] == [i]


def test_passages_are_searched_in_blocks_of_bounded_length():
    rows = [(1, "a" * 5), (2, "b" * 30), (3, "c"), (4, "d"), (5, "e"), (6, "f")]
    blocks = list(decontamination._blocks(iter(rows), most_items=3, most_chars=10))
    assert [[i for i, _ in block] for block in blocks] == [[1], [2], [3, 4, 5], [6]]
