import random

from xxhash import xxh64_intdigest

from marketbars.llm.simhash import fingerprint, near_duplicates


def plain_fingerprint(text, size=4):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxh64_intdigest(x, 42) for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance):
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance:
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_fingerprint_is_the_majority_of_shingle_bits():
    for text in (None, "", "one two", "One TWO three four FIVE É", "a b c d a b c d a b"):
        assert fingerprint((text or "").encode(), 4) & (1 << 64) - 1 == plain_fingerprint(text)


def test_groups_equal_all_pairs_comparison(documents):
    rng = random.Random(3)
    texts = []
    for _ in range(12):
        words = [rng.choice("abcdefghijklmnop") * rng.randint(1, 4) for _ in range(rng.randint(30, 300))]
        for _ in range(5):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "changed"
    rng.shuffle(texts)
    found = {r["doc_id"]: r for r in near_duplicates(documents(texts + [None, ""])).collect()}
    prints = {i: plain_fingerprint(text) for i, text in enumerate(texts + [None, ""])}
    expected = plain_groups(prints, 4)
    assert {i: int(r["fingerprint"], 16) for i, r in found.items()} == prints
    assert {i: r["component_id"] for i, r in found.items()} == expected
    assert len(set(expected.values())) < len(texts)


def test_large_bucket_of_near_copies_is_one_group(documents):
    words = [f"w{i}" for i in range(2_000)]
    texts = [" ".join([*words[:i], "new", *words[i + 1 :]]) for i in range(60)]
    found = near_duplicates(documents(texts)).collect()
    expected = plain_groups({i: plain_fingerprint(t) for i, t in enumerate(texts)}, 4)
    assert {r["doc_id"]: r["component_id"] for r in found} == expected


def test_odd_rows(odd_docs):
    found = [(r["doc_id"], r["fingerprint"], r["component_id"]) for r in near_duplicates(odd_docs).collect()]
    assert sorted(x[0] for x in found) == [0, 1, 2, 3, 3, 4, 5, 6, 7]
    assert {x[1:] for x in found if x[0] in (0, 1, 2)} == {("0" * 16, 0)}
    assert near_duplicates(odd_docs.limit(0)).count() == 0
