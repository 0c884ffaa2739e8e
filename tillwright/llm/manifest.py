"""Merkle manifest of a dataset: one root hash that vouches for every row.

Every row has a digest, its leaf.  Within a group the leaves stand in key order;
runs of FAN consecutive nodes are hashed into their parent, level by level,
until one node is left, the group's subroot.  The subroots, in group order, are
hashed into the root in the same way.

While a parent is hashed, the SHA-256 state before each of its children is
copied and kept.  To check a changed row, its parent's hash is resumed from the
state before that row's place: only the replacement and the siblings to its
right are hashed, not those to its left.  This repeats up to the root.

Trees are cut into blocks of BLOCK consecutive nodes, each built and checked by
one task, so neither a large group nor the whole table ever meets in one place.
A block gets its own way to the root, a few kilobytes, from the block above it.

Defined results for odd rows: a NULL value has a digest of its own; rows with a
NULL group form the first group; NULL keys come first; rows that share a key are
ordered by digest.  An empty table has no leaves and no root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.operators.ranking import global_row_number
from tillwright.sources.warehouse import Stages, sized_lookup
from tillwright.workers import run_in_workers

run_in_workers(__name__)
c = F.col

FAN = 8
BLOCK = FAN**4
# The tree of subroots; trees of groups are numbered from 0.
_TOP = -1
_NODE = "tree long, place long, size long, digest string, group_tree long"
_WAY = "tree long, block long, lefts array<string>, rights array<string>, subroot string, root string"


def row_digest(values: Sequence[Column | str]) -> Column:
    """Hexadecimal SHA-256 of a row: each value as ``bytes:text``, or ``-`` if NULL."""
    texts = [(c(v) if isinstance(v, str) else v).cast("string") for v in values]
    parts = [
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts
    ]
    return F.sha2(F.concat(*parts), 256)


def _levels(size: int) -> int:
    """Levels that a block adds to a tree of ``size`` nodes: up to its only node, or the whole block's height."""
    levels = 0
    while size > 1 and FAN**levels < BLOCK:
        size = -(-size // FAN)
        levels += 1
    return levels


class _Block:
    """A run of sibling subtrees, with the hash state kept before every child."""

    def __init__(self, digests: Sequence[str], levels: int):
        self.nodes = [[digest.encode() for digest in digests]]
        self.states: list[list] = []
        for _ in range(levels):
            below, states, parents = self.nodes[-1], [], []
            for first in range(0, len(below), FAN):
                state = hashlib.sha256()
                for child in below[first : first + FAN]:
                    states.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.states.append(states)
            self.nodes.append(parents)

    def sides(self, place: int) -> tuple[list[bytes], list[bytes]]:
        """The siblings to the left and right of the way up from ``place``, one entry per level."""
        lefts, rights = [], []
        for below in self.nodes[:-1]:
            first = place - place % FAN
            lefts.append(b"".join(below[first:place]))
            rights.append(b"".join(below[place + 1 : first + FAN]))
            place //= FAN
        return lefts, rights


def _ordered(nodes: pa.Table) -> tuple[pa.Table, _Block]:
    nodes = nodes.sort_by("place")
    return nodes, _Block(nodes["digest"].to_pylist(), _levels(nodes["size"][0].as_py()))


def _block_top(nodes: pa.Table) -> pa.Table:
    """The node that a block of nodes adds up to."""
    nodes, block = _ordered(nodes)
    first = nodes.slice(0, 1).to_pylist()[0]
    return pa.table(
        {
            "tree": [first["tree"]],
            "place": [first["place"] // BLOCK],
            "size": [-(-first["size"] // BLOCK)],
            "digest": [block.nodes[-1][0].decode()],
            "group_tree": [first["tree"]],
        }
    )


def _ways_down(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """For every node of a block, the siblings on its way to the root."""
    nodes, block = _ordered(nodes)
    (way,) = above.to_pylist()
    rows = []
    for place, node in enumerate(nodes.to_pylist()):
        lefts, rights = block.sides(place)
        is_subroot = node["group_tree"] != node["tree"]
        rows.append(
            {
                "tree": node["group_tree"],
                "block": 0 if is_subroot else node["place"],
                "lefts": [side.decode() for side in lefts] + way["lefts"],
                "rights": [side.decode() for side in rights] + way["rights"],
                "subroot": node["digest"] if is_subroot else way["subroot"],
                "root": way["root"],
            }
        )
    texts = pa.list_(pa.string())
    types = [pa.int64(), pa.int64(), texts, texts, pa.string(), pa.string()]
    return pa.Table.from_pylist(rows, pa.schema(list(zip(rows[0], types))))


def _checked(leaves: pa.Table, above: pa.Table) -> pa.Table:
    """Proof and folded root of every leaf of a block."""
    leaves, block = _ordered(leaves)
    (way,) = above.to_pylist()
    upper = [(hashlib.sha256(left.encode()), right.encode()) for left, right in zip(way["lefts"], way["rights"])]
    upper_proof = "".join(left + right for left, right in zip(way["lefts"], way["rights"])).encode()
    proofs, folded = [], []
    for place, presented in enumerate(leaves["presented"].to_pylist()):
        lefts, rights = block.sides(place)
        proof = b"".join(side for pair in zip(lefts, rights) for side in pair)
        proofs.append(hashlib.sha256(proof + upper_proof).hexdigest())
        before = [states[place // FAN**level] for level, states in enumerate(block.states)]
        node = presented.encode()
        for kept, right in [*zip(before, rights), *upper]:
            state = kept.copy()
            state.update(node + right)
            node = state.hexdigest().encode()
        folded.append(node.decode())
    same = {name: pa.array([way[name]] * len(leaves), pa.string()) for name in ("subroot", "root")}
    found = {**same, "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string())}
    for name, values in found.items():
        leaves = leaves.append_column(name, values)
    return leaves


def _by_block(nodes: DataFrame):
    return nodes.groupBy("tree", F.floor(c("place") / BLOCK).cast("long").alias("block"))


def _storeys(stages: Stages, nodes: DataFrame, largest: int, name: str) -> list[DataFrame]:
    """The stored storeys of blocks above ``nodes``, up to one node per tree."""
    out = []
    while not out or largest > 1:
        tops = _by_block(nodes.select("tree", "place", "size", "digest")).applyInArrow(_block_top, _NODE)
        nodes = stages.save(f"{name}-{len(out)}", tops)
        out.append(nodes)
        largest = -(-largest // BLOCK)
    return out


@dataclass(frozen=True)
class Manifest:
    """The stored trees of a dataset.

    ``leaves`` has a row per dataset row, ``storeys`` the nodes above them, the
    last of which is the root; ``subroots(group, rows, subroot)`` has a row per
    group.
    """

    leaves: DataFrame
    storeys: list[DataFrame]
    subroots: DataFrame

    @property
    def root(self) -> str | None:
        """The hash that vouches for the whole dataset; None for an empty one."""
        top = self.storeys[-1].first()
        return top["digest"] if top else None

    def ways(self) -> DataFrame:
        """The siblings on the way to the root, for every block of leaves."""
        none = F.array().cast("array<string>")
        ways = self.storeys[-1].select(
            "tree",
            c("place").alias("block"),
            none.alias("lefts"),
            none.alias("rights"),
            F.lit(None).cast("string").alias("subroot"),
            c("digest").alias("root"),
        )
        for nodes in reversed(self.storeys[:-1]):
            ways = _by_block(nodes).cogroup(ways.groupBy("tree", "block")).applyInArrow(_ways_down, _WAY)
        return ways

    def check(self) -> DataFrame:
        """Fold every row's presented digest into the root.

        Returns group, key and leaf with subroot, root, proof_sha256 (the hash
        of all siblings on the way), folded_root, and verified: whether the
        folded root is the manifest's.
        """
        added = ("subroot", "root", "proof_sha256", "folded_root")
        schema = self.leaves.withColumns({name: F.lit("") for name in added}).schema
        blocks = _by_block(self.leaves).cogroup(self.ways().groupBy("tree", "block"))
        checked = blocks.applyInArrow(_checked, schema)
        verified = (c("folded_root") == c("root")).alias("verified")
        return checked.select("group", "key", c("digest").alias("leaf"), *added, verified)


def build_manifest(rows: DataFrame) -> Manifest:
    """Hash ``rows(group, key, leaf, presented)`` into a manifest.

    ``leaf`` is the digest to vouch for, ``presented`` the one found later, to
    be checked against it.
    """
    stages = Stages(rows.sparkSession)
    # A stored number tells rows apart that are equal in everything else, so they can be dealt to several tasks.
    copy = F.monotonically_increasing_id().alias("copy")
    rows = stages.save("rows", rows.select("group", "key", "leaf", "presented", copy))
    order = [c(name).asc_nulls_first() for name in rows.columns]
    placed = global_row_number(rows, order, "row", stages)
    first_row = F.min("row") - 1
    groups = stages.save(
        "groups",
        placed.groupBy(c("group").alias("name")).agg(first_row.alias("tree"), F.count(F.lit(1)).alias("size")),
    )
    leaves = stages.save(
        "leaves",
        placed.join(sized_lookup(groups), c("group").eqNullSafe(c("name"))).select(
            "tree", (c("row") - 1 - c("tree")).alias("place"), "size", "group", "key", c("leaf").alias("digest"), "presented"
        ),
    )
    stages.drop("rows", "numbered")
    sizes = groups.agg(F.coalesce(F.max("size"), F.lit(0)), F.count(F.lit(1))).first()
    *inner, subroots = _storeys(stages, leaves, sizes[0], "group")
    top = global_row_number(subroots.select("tree", "digest"), [c("tree")], "row", stages).select(
        F.lit(_TOP).cast("long").alias("tree"),
        (c("row") - 1).alias("place"),
        c("_rows").alias("size"),
        "digest",
        c("tree").alias("group_tree"),
    )
    names = groups.join(subroots.select("tree", "digest"), "tree").select(
        c("name").alias("group"), c("size").alias("rows"), c("digest").alias("subroot")
    )
    return Manifest(leaves, [*inner, top, *_storeys(stages, top, sizes[1], "top")], names)


def manifest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of all documents by language, checked against a copy in which a third of the texts lost their capitals."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    fields = ["doc_id", "source", "lang", "n_chars"]
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.crc32(c("doc_id").cast("string").cast("binary")) % 3 == 0
    leaf = row_digest([*fields, "text"])
    found = F.when(changed, row_digest([*fields, F.translate("text", capitals, capitals.lower())])).otherwise(leaf)
    rows = docs.select(c("lang").alias("group"), c("doc_id").alias("key"), leaf.alias("leaf"), found.alias("presented"))
    return build_manifest(rows).check().drop("group").withColumnRenamed("key", "doc_id")
