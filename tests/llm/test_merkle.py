"""The Merkle manifest against a plain recursive version; the rows are made up."""

import zlib
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from driftwood.llm import merkle


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    texts = [None if x is None else str(x) for x in fields]
    return digest(*("-" if x is None else f"{len(x.encode())}:{x}" for x in texts))


def climb(nodes):
    """The root and, for every node, the siblings on its way up with their side."""
    paths, of = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        for k, below in enumerate(of):
            beside = k ^ 1
            for start in below:
                paths[start].append(("", "") if beside == len(nodes) else
                                    (nodes[beside], "") if k & 1 else ("", nodes[beside]))
        of = [sum(of[k:k + 2], []) for k in range(0, len(of), 2)]
        nodes = [digest(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0], paths


def expected(rows, altered):
    branches = defaultdict(list)
    for row in rows:
        branches[row[2]].append(row)
    names = sorted(branches, key=lambda name: (name is not None, (name or "").encode()))
    for group in branches.values():
        group.sort(key=lambda row: (row[0], leaf(*row)))
    trees = {name: climb([leaf(*row) for row in branches[name]]) for name in names}
    root, tops = climb([trees[name][0] for name in names])
    found = []
    for name, top in zip(names, tops):
        subroot, paths = trees[name]
        for row, path in zip(branches[name], paths):
            node = leaf(*row[:3], row[3] + 1, row[4]) if altered(row) and row[3] is not None else leaf(*row)
            for left, right in path + top:
                node = digest(left, node, right)
            found.append((row[0], leaf(*row), subroot, root, digest(*(x for pair in path + top for x in pair)), node,
                          node == root))
    return sorted(found)


def by_checksum(row):
    return zlib.crc32(str(row[0]).encode()) % 7 == 0


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_documents_table(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = [tuple(row) for row in spark.read.parquet(f"{folder}/documents.parquet")
            .select("doc_id", "source", "lang", "n_chars", "text").collect()]
    assert sorted(map(tuple, merkle.verified_documents(spark, folder).collect())) == expected(rows, by_checksum)


def made(spark, rows):
    return spark.createDataFrame([(*row, "x", 1) for row in rows],
                                 "doc_id long, source string, lang string, n_chars long, text string, branch string, place int")


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_blocks_of_any_size_give_one_tree(spark, levels):
    rows = [(k, f"s{k % 3}", [None, "", "de", "én", "b-b"][min(k % 7, 4)], None if k % 11 == 0 else k, "é" * k) for k in range(75)]
    rows += [(3, None, "lone", None, None), (80, "s", "de", 5, "same"), (80, "s", "de", 5, "same")]
    got = merkle.manifest(made(spark, rows), depth=levels)
    want = expected(rows, lambda row: False)
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, digest(*r.proof), r.folded_root, r.copied is None)
                  for r in got.collect()) == want


def test_a_version_copies_only_ancestors(spark):
    rows = [(k, "s", "en", k, "text") for k in range(3000)]
    changed = F.when(F.col("doc_id") == 1234, F.lit("f" * 64))
    got = {r.doc_id: r for r in merkle.manifest(made(spark, rows), changed).collect()}
    assert [k for k, r in got.items() if r.copied] == [1234]
    assert len(got[1234].copied) == 13 and got[1234].copied[0] == "f" * 64
    assert got[1234].copied[-1] == got[1234].folded_root != got[1234].root


def test_single_and_no_rows(spark):
    row = (1, None, None, None, None)
    only = merkle.manifest(made(spark, [row])).first()
    assert (only.leaf, only.root, only.proof) == (leaf(*row), leaf(*row), [])
    assert merkle.manifest(made(spark, [])).collect() == []
