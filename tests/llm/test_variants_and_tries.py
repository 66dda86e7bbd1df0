"""Near-duplicate groups, the conversation trie and spelling variants against brute force.

All words, texts and chat turns here are made up for the tests.
"""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sitescope.llm import min_hash, prefix_trie, spelling


def shingle_set(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i: i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset()


def test_similar_groups_equal_brute_force(spark):
    rng = random.Random(4)
    word = lambda: f"w{rng.randrange(3000)}"
    rows = [(1, None), (2, ""), (3, "Two words"), (4, "two  WORDS"), (5, "one two three")]
    for family in range(12):  # edited copies whose similarities lie around the limit
        base = [word() for _ in range(rng.choice([8, 40, 300]))]
        for _ in range(8):
            text = list(base)
            for _ in range(rng.randrange(0, max(2, len(base) // 25))):
                text[rng.randrange(len(text))] = word()
            rows.append((len(rows) + 1, " ".join(text)))
        rows.append((len(rows) + 1, rows[-1][1]))  # an exact copy
    rows.append((len(rows) + 1, " ".join(word() for _ in range(30_000))))
    rng.shuffle(rows)
    sets = {i: shingle_set(t) for i, t in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    docs = spark.createDataFrame([(i, t, "x", "x") for i, t in rows], "doc_id long, text string, node string, id string")
    found = {r["doc_id"]: (r["n_shingles"], r["component"]) for r in min_hash.similar_groups(docs).collect()}
    assert found == {i: (len(s), root(i)) for i, s in sets.items()}
    assert min_hash.similar_groups(docs.limit(0)).count() == 0


def test_links_within_a_large_crowd_are_all_found(spark):
    """Edits of one text that mostly stay just below the limit; the few links are between any two of them."""
    rng, texts = random.Random(5), []
    for i in range(200):
        text = [f"w{j}" for j in range(400)]
        for j in rng.sample(range(400), 7):
            text[j] = f"v{i}x{j}"
        texts.append(" ".join(text))
    sets, group = [shingle_set(t) for t in texts], list(range(200))
    for a in range(200):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert 150 < len(set(group)) < 200
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component"] for r in min_hash.similar_groups(docs).collect()}
    assert found == dict(enumerate(group))


def test_borrowed_bins_agree_as_often_as_sets_are_similar():
    import numpy as np
    order, rng, agree = min_hash.borrowing_order(), np.random.default_rng(0), []
    for _ in range(300):
        own = np.unique(rng.integers(0, 2 ** 64, 9, np.uint64))
        agree.append((min_hash.bin_minima(own[:8], order) == min_hash.bin_minima(own, order)).mean())
    assert abs(np.mean(agree) - 8 / 9) < 0.02


@pytest.mark.parametrize("shard_turns", [3, 1 << 18])
def test_trie_equals_brute_force(spark, shard_turns):
    rng = random.Random(2)
    turns = [(c, t, rng.choice(["user", None]), rng.choice(["a b", "c", "", None])) for c in range(60)
             for t in range(rng.randrange(1, 6))]
    turns += [(100, t, "user", f"turn {t}") for t in range(50)] + [(None, 0, "user", "lost")]
    rng.shuffle(turns)
    table = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn int, role string, text string, a string")
    convs = spark.createDataFrame([(c,) for c in [*range(60), 100, 200, 201]], "conv_id long")
    paths = {c: [] for c in [*range(60), 100, 200, 201]}
    for c, t, role, text in sorted((t for t in turns if t[0] is not None), key=lambda t: t[:2]):
        paths[c].append((role or "", text or ""))
    members, below, stops = defaultdict(list), defaultdict(set), defaultdict(list)
    for c, path in paths.items():
        stops[tuple(path)].append(c)
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(c)
            if d:
                below[tuple(path[:d - 1])].add(tuple(path[:d]))
    leaves, saved, want = {}, {}, Counter()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in below[node]) or 1
        saved[node] = sum(saved[k] for k in below[node]) + (
            (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0)
        ids = ",".join(map(str, sorted(stops[node])))
        want[min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below[node]),
             leaves[node], saved[node], hashlib.sha256(ids.encode()).hexdigest()] += 1
    assert Counter(map(tuple, prefix_trie.prefix_trie(table, convs, shard_turns).collect())) == want
    assert prefix_trie.prefix_trie(table.limit(0)).count() == 0


def test_slots_are_minimal_and_checked():
    import numpy as np
    keys = np.random.default_rng(1).integers(-2 ** 63, 2 ** 63, (2, 5000))
    slots = prefix_trie.SlotTable(*keys)
    assert sorted(slots(*keys)) == list(range(5000))
    assert (slots(keys[0], keys[1] + 1) == -1).all()


def one_edit(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if a == b or len(long) - len(short) > 1:
        return False
    at = next((i for i in range(len(short)) if short[i] != long[i]), len(short))
    return short[at + (len(short) == len(long)):] == long[at + 1:]


def test_spelling_forms_equal_brute_force(spark):
    rng = random.Random(3)
    counts = {"".join(rng.choice("abé") for _ in range(rng.randrange(5, 9))): rng.randrange(3, 60) for _ in range(400)}
    counts |= {"z" * 3000: 9, "z" * 2999: 3, "ÿÿÿÿÿ": 3}
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    form = {}
    for a, others in near.items():
        best = min(others, key=lambda b: (-counts[b], b), default=None)
        if best and counts[best] >= 2 * counts[a]:
            form[a] = best

    def last(a):
        return last(form[a]) if a in form else a

    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()] + [(None, 5, "x")], "word string, n int, root string")
    found = {r["word"]: tuple(r)[1:] for r in spelling.spelling_forms(words).collect()}
    assert found == {a: (form.get(a), last(a), n, len(near[a]), counts.get(form.get(a))) for a, n in counts.items()}
    assert spelling.spelling_forms(words.limit(0)).count() == 0


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "ÉCLAIR Straße1two"), (2, None), (3, "")], "doc_id long, text string")
    assert [r["word"] for r in spelling.letter_runs(docs).collect()] == ["Éclair", "straße", "two"]
    repeated = docs.select(F.explode(F.array_repeat(F.lit("words"), 3)).alias("word"))
    assert [tuple(r) for r in spelling.count_words(repeated).collect()] == [("words", 9)]
