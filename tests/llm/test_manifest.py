"""The Merkle manifest against a plain recursive tree."""

from __future__ import annotations

import hashlib

from tillwright.llm import manifest

FIELDS = "group string, key long, leaf string, presented string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The top of a tree and, for every leaf, its siblings level by level."""
    siblings, above = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(above):
            first = place - place % 8
            siblings[leaf] += "".join(nodes[first:place] + nodes[place + 1 : first + 8])
            above[leaf] = place // 8
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], siblings


def expected(rows: list[tuple]) -> dict:
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(row[0], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [tree([row[2] for row in groups[name]]) for name in names]
    root, tops = tree([subroot for subroot, _ in trees])
    out = {}
    for name, (subroot, siblings), top in zip(names, trees, tops):
        for row, proof in zip(groups[name], siblings):
            out[name, row[1], row[2]] = (subroot, root, sha(proof + top), row[2] == row[3])
    return out


def test_manifest_equals_plain_tree(spark, monkeypatch):
    # Small blocks make several storeys of few rows.
    monkeypatch.setattr(manifest, "BLOCK", 64)
    rows = [("b", i, sha(f"b{i}"), sha(f"b{i}" if i % 3 else "changed")) for i in range(521)]
    rows += [(None, 1, sha("n"), sha("n")), ("é", None, sha("x"), sha("x")), ("é", -5, sha("y"), sha("z"))]
    rows += [(f"g{i:02d}", 7, sha(f"g{i}"), sha(f"g{i}")) for i in range(11)]
    built = manifest.build_manifest(spark.createDataFrame(rows, FIELDS).repartition(3))
    want = expected(rows)
    got = {
        (r["group"], r["key"], r["leaf"]): (r["subroot"], r["root"], r["proof_sha256"], r["verified"])
        for r in built.check().collect()
    }
    assert got == want
    assert {built.root} == {root for _, root, *_ in want.values()}
    assert {(r["group"], r["subroot"]) for r in built.subroots.collect()} == {
        (key[0], value[0]) for key, value in want.items()
    }


def test_repeated_rows_and_a_lone_leaf(spark):
    same = [("a", 1, sha("r"), sha("r"))] * 9
    rows = manifest.build_manifest(spark.createDataFrame(same, FIELDS)).check().collect()
    assert len(rows) == 9 and all(r["verified"] for r in rows)
    (lone,) = manifest.build_manifest(spark.createDataFrame(same[:1], FIELDS)).check().collect()
    assert lone["root"] == lone["subroot"] == lone["leaf"] and lone["proof_sha256"] == sha("")


def test_empty_table(spark):
    built = manifest.build_manifest(spark.createDataFrame([], FIELDS))
    assert built.check().count() == 0 and built.root is None


def test_row_digest_keeps_null_empty_and_neighbours_apart(spark):
    rows = [(None, "ab"), ("", "ab"), ("a", "b"), ("ab", None), ("ab", ""), ("é", "-")]
    digests = spark.createDataFrame(rows, "x string, y string").select(manifest.row_digest(["x", "y"])).collect()
    assert len({d[0] for d in digests}) == len(rows)
    assert digests[5][0] == sha("2:é1:-")
