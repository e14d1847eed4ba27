"""Deduplication and mixing against brute-force versions on small made-up texts."""

import random
from collections import defaultdict

import pytest
from xxhash import xxh64_intdigest

from driftwood.llm import components, exact_dedup, mixing, simhash, substring_dedup
from driftwood.llm.components import connected_components

random.seed(3)
VOCABULARY = ["".join(random.choice("abcdefgh") for _ in range(5)) for _ in range(400)]


def prose(words, seed):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=words))


def near_copy(text, seed):
    words = text.split()
    words[random.Random(seed).randrange(len(words))] = "changed"
    return " ".join(words)


BASE = [prose(300, k) for k in range(12)]
ROWS = ([(k, text, f"s{k % 3}") for k, text in enumerate(BASE)]
        + [(20 + k, near_copy(BASE[k % 4], k), None) for k in range(12)]
        + [(40, BASE[0], "s0"), (41, BASE[0].replace(" ", "  "), "s1"), (42, None, "s0"), (43, "", "s0"),
           (44, " \n", None), (45, "one", "s2"), (46, "Ünï " * 3000, "s2"), (46, "Ünï " * 3000, "s2")])


def test_exact_duplicates(texts):
    found = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.exact_duplicates(texts(*ROWS)).collect()}
    assert found[0] == found[40] == found[41] == (41, 3)  # the longest original stays
    assert found[42] == found[43] == found[44] == (44, 3)
    assert found[46] == (46, 2) and found[1] == (1, 1)
    kept = exact_dedup.without_exact_duplicates(texts(*ROWS))
    assert kept.columns == texts(*ROWS).columns
    assert kept.filter("doc_id = 46").count() == 1


def test_very_common_text_is_one_group(texts):
    rows = [(k, "a b" if k % 2 else "ab ", None) for k in range(300)] + [(900, "other", None)]
    found = exact_dedup.exact_duplicates(texts(*rows)).collect()
    assert {(r.keep_id, r.group_size) for r in found} == {(0, 300), (900, 1)}
    assert sum(r.kept for r in found) == 2


def plain_fingerprint(text):
    words = (text or "").lower().split() if (text or "").isascii() else text.split()
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(texts):
    found = {r.doc_id: r for r in simhash.near_duplicates(texts(*ROWS)).collect()}
    prints = {k: plain_fingerprint(text) for k, text, _ in ROWS if k != 46}
    assert all(found[k].fingerprint % (1 << 64) == bits for k, bits in prints.items())
    prints[46] = found[46].fingerprint % (1 << 64)
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {k: found[k].component_id for k in prints} == group


def test_near_pairs_are_joined_without_a_broadcast(spark):
    prints = spark.createDataFrame([(1, 0), (2, 7), (3, -1)], "id long, fingerprint long")
    pairs = simhash.close_pairs(prints)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert [tuple(pair) for pair in pairs.collect()] == [(1, 2)]


def test_near_duplicates_send_no_table_to_the_driver(texts, monkeypatch):
    plans = []

    def planned(df, name, store=simhash.stored):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df, name)

    monkeypatch.setattr(simhash, "stored", planned)
    monkeypatch.setattr(components, "stored", planned)
    docs = texts(*ROWS)
    for found in (simhash.near_duplicates(docs), simhash.without_near_duplicates(docs)):
        plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert sum("SortMergeJoin" in plan for plan in plans) > 4
    assert not [plan for plan in plans if "Broadcast" in plan]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 60)] + [(100, 90), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == dict.fromkeys(range(1, 61), 1) | {90: 90, 100: 90}


def without_repeats(rows, length):
    seen, kept = set(), {}
    for k, text, _ in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                covered[i:i + length] = b"\1" * length
            seen.add(data[i:i + length])
        kept[k] = bytes(x for x, c in zip(data, covered) if not c)
    return kept


def test_repeated_passages(texts):
    rows = ROWS[:-1] + [(50, "ab" * 300, None), (51, "xab" + "ab" * 60, None), (52, "b" * 99, None), (53, "b" * 99, None)]
    found = {r.doc_id: bytes(r.kept) for r in substring_dedup.without_repeats(texts(*rows)).collect()}
    assert found == without_repeats(rows, 100)


def test_targets_stop_at_twice_the_source():
    targets = mixing.token_targets({"a": 100, "b": 1000, None: 1000})
    assert targets == {"a": 200.0, "b": pytest.approx(2950 / 3), None: pytest.approx(5900 / 3)}


def test_mix_meets_targets(texts):
    rows = [(k, prose(10 + k % 90, k), ["s0", "s1", None][k % 3]) for k in range(600)] + [(999, None, "s1")]
    taken, target = defaultdict(int), {}
    for r in mixing.mixed(texts(*rows)).collect():
        source = dict((k, s) for k, _, s in rows)[r.doc_id]
        taken[source] += r.copies * r.size
        target[source] = r.target
        assert 0 <= r.copies <= 2
    assert all(abs(taken[s] - target[s]) <= 60 for s in target)
    repeated = mixing.repeated_to_mix(texts(*rows))
    assert repeated.columns == texts(*rows).columns


@pytest.mark.parametrize("operator", [
    exact_dedup.exact_duplicates, exact_dedup.without_exact_duplicates, simhash.near_duplicates,
    simhash.without_near_duplicates, substring_dedup.without_repeats, mixing.mixed, mixing.repeated_to_mix])
def test_empty_tables(texts, operator):
    assert operator(texts((1, "a", None)).filter("false")).count() == 0


@pytest.mark.parametrize("operator", [
    exact_dedup.without_exact_duplicates, simhash.without_near_duplicates, mixing.repeated_to_mix])
def test_other_columns_pass_whatever_their_names(spark, operator):
    rows = [(k, prose(40, k), "s0", {"a": str(k)}, "u", 1, k, None) for k in (1, 2, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, meta map<string,string>, `meta.url` string, "
                                       "copies int, size long, `odd``name` string")
    found = operator(docs)
    assert found.columns == docs.columns
    assert {(r.doc_id, r.meta["a"], r["meta.url"], r["size"]) for r in found.collect()} <= {(1, "1", "u", 1), (2, "2", "u", 2)}
    if operator is not mixing.repeated_to_mix:
        assert sorted(r.doc_id for r in found.collect()) == [1, 2]
