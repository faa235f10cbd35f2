"""Trie of conversations: every opening that conversations share, and what sharing it saves.

Conversations are sorted by their turns, so that all that begin alike lie side by
side, and neighbours are linked by the number of turns they have in common.  Taking
the links from the longest to the shortest, a union-find joins neighbouring
groups: each join is a node where conversations part.

Every partition of the sorted rows is joined by itself.  Only the openings of its
first and last conversation may go on in the next partition.  These are contracted
to one row per partition, and the same union-find joins them across boundaries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citaflow.llm.text_columns import words_in
from citaflow.session import checkpoint

NO_MEMBERS = hashlib.sha256(b"").hexdigest()
_NOBODY = 2**63 - 1


class Part(NamedTuple):
    """What is known of one node: sums over its members and finished children."""

    members: int = 0
    first: int = _NOBODY
    children: int = 0
    leaves: int = 0
    saved: int = 0
    #: Hash of the ids that end here, or the number of a run of ids that may go on elsewhere.
    ends: str | None = None
    run: bytes | None = None
    #: (partition, place) of the unfinished nodes that this one joins.
    places: tuple = ()

    def joined(self, other: Part) -> Part:
        return Part(
            self.members + other.members, min(self.first, other.first), self.children + other.children,
            self.leaves + other.leaves, self.saved + other.saved, self.ends or other.ends, self.run or other.run,
            self.places + other.places,
        )


class Node(NamedTuple):
    """A node with its totals; ``below`` are the numbers of its children."""

    depth: int
    part: Part
    below: list[int]
    reaches_first: bool
    reaches_last: bool


def common_turns(left: list, right: list) -> int:
    """Number of turns in which two conversations begin alike."""
    if left == right:
        return len(left)
    count = 0
    for one, other in zip(left, right):
        if one != other:
            break
        count += 1
    return count


def joined_nodes(openings: list[dict[int, Part]], words: list[list[int]], common: list[int], keep_open: bool) -> Iterator[Node]:
    """All nodes over sorted neighbours, children before parents.

    ``openings[i]`` has what item i adds to the node at each depth, its own depth
    being the largest; ``words[i]`` the words of its turns, and ``common[i]`` the
    turns it shares with item i - 1.  With ``keep_open``, nodes that reach the first
    or last item are left as they are and add nothing to their parents.
    """
    last = len(openings) - 1
    root = list(range(last + 1))
    span = [(place, place) for place in root]
    depth = [max(opening) for opening in openings]
    top = [opening.pop(depth[place]) for place, opening in enumerate(openings)]
    below: list[list[int]] = [[] for _ in openings]
    count = 0

    def find(place: int) -> int:
        while root[place] != place:
            root[place] = root[root[place]]
            place = root[place]
        return place

    def rise(group: int, target: int) -> Iterator[Node]:
        """Finish the nodes of a group down to just below depth ``target``."""
        nonlocal count
        while depth[group] > target:
            part, level = top[group], depth[group]
            first, end = span[group][0] == 0, span[group][1] == last
            unfinished = keep_open and (first or end)
            above = Part()
            if not unfinished:
                saved = part.saved + ((part.members - 1) * words[group][level - 1] if level else 0)
                part = part._replace(leaves=part.leaves if part.children else 1, saved=saved)
                above = Part(part.members, part.first, 1, part.leaves, saved)
            yield Node(level, part, below[group], first, end)
            below[group] = [count]
            count += 1
            depth[group] = level - 1
            top[group] = above.joined(openings[group].pop(level - 1, Part()))

    for place in sorted(range(1, last + 1), key=lambda place: -common[place]):
        one, other = find(place - 1), find(place)
        yield from rise(one, common[place])
        yield from rise(other, common[place])
        if len(openings[one]) < len(openings[other]):
            one, other = other, one
        for level, part in openings[other].items():
            openings[one][level] = openings[one].get(level, Part()).joined(part)
        root[other] = one
        span[one] = (min(span[one][0], span[other][0]), max(span[one][1], span[other][1]))
        top[one] = top[one].joined(top[other])
        below[one] += below[other]
    if openings:
        yield from rise(find(0), -1)


_PART = "struct<depth: int, members: bigint, first: bigint, children: bigint, leaves: bigint, saved: bigint, ends: string, run: binary>"
_EDGE = f"struct<turns: array<binary>, words: array<int>, parts: array<{_PART}>>"
#: A finished node, the contracted edges of a partition, or a run of ids at its edge.
_PIECES = (
    "piece int, conv_id bigint, depth int, parent_conv_id bigint, parent_place int, n_convs bigint, n_children bigint,"
    f" n_leaves bigint, saved_tokens bigint, ends_sha256 string, edges array<{_EDGE}>, run binary, ids string"
)
_PART_TYPE = pa.struct([
    ("depth", pa.int32()), ("members", pa.int64()), ("first", pa.int64()), ("children", pa.int64()),
    ("leaves", pa.int64()), ("saved", pa.int64()), ("ends", pa.string()), ("run", pa.binary()),
])
_EDGES_TYPE = pa.list_(pa.struct([("turns", pa.list_(pa.binary())), ("words", pa.list_(pa.int32())), ("parts", pa.list_(_PART_TYPE))]))
_PIECE_TYPES = pa.schema([
    ("piece", pa.int32()), ("conv_id", pa.int64()), ("depth", pa.int32()), ("parent_conv_id", pa.int64()),
    ("parent_place", pa.int32()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()), ("edges", _EDGES_TYPE), ("run", pa.binary()), ("ids", pa.string()),
])


def _place(node: Node) -> int:
    """Place of an unfinished node: its depth on the first conversation, or below zero on the last one."""
    return node.depth if node.reaches_first else -1 - node.depth


def _join_partition(batches):
    """Finished nodes of one sorted partition, its contracted edges, and the runs of ids at them."""
    piece = TaskContext.get().partitionId()
    turns: list[list[bytes]] = []
    words: list[list[int]] = []
    ids: list[list[str]] = []
    for batch in batches:
        for number, digests, counts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if not turns or turns[-1] != digests:
                turns.append(digests)
                words.append(counts)
                ids.append([])
            ids[-1].append(str(number))
    if not turns:
        return
    common = [0, *(common_turns(*pair) for pair in zip(turns, turns[1:]))]
    openings, runs = [], {}
    for place, (own, members) in enumerate(zip(turns, ids, strict=True)):
        listed, ends, run = ",".join(members), None, None
        if place in (0, len(turns) - 1):
            run = hashlib.sha256(b"".join(own)).digest()
            runs[run] = listed
        else:
            ends = hashlib.sha256(listed.encode()).hexdigest()
        openings.append({len(own): Part(len(members), int(members[0]), ends=ends, run=run)})

    nodes = list(joined_nodes(openings, words, common, keep_open=True))
    parents = {child: node for node in nodes for child in node.below}
    rows, edges = [], ([], [])
    for number, node in enumerate(nodes):
        part = node.part
        if node.reaches_first or node.reaches_last:
            edges[not node.reaches_first].append(dict(zip(_PART_TYPE.names, (node.depth, *part[:7]), strict=True)))
            continue
        parent = parents[number]
        finished = not (parent.reaches_first or parent.reaches_last)
        rows.append({
            "piece": piece, "conv_id": part.first, "depth": node.depth, "parent_conv_id": parent.part.first if finished else None,
            "parent_place": None if finished else _place(parent), "n_convs": part.members, "n_children": part.children,
            "n_leaves": part.leaves, "saved_tokens": part.saved, "ends_sha256": part.ends or NO_MEMBERS,
        })
    sides = [{"turns": turns[side], "words": words[side], "parts": edges[-side]} for side in (0, -1) if edges[-side]]
    rows.append({"piece": piece, "edges": sides})
    rows += [{"piece": piece, "run": run, "ids": listed} for run, listed in runs.items()]
    for start in range(0, len(rows), 10_000):
        yield pa.RecordBatch.from_pylist(rows[start : start + 10_000], schema=_PIECE_TYPES)


_MERGED = (
    "conv_id bigint, depth int, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint,"
    " saved_tokens bigint, ends_sha256 string, run binary, places array<struct<piece: int, place: int>>"
)
_MERGED_TYPES = pa.schema([
    ("conv_id", pa.int64()), ("depth", pa.int32()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()),
    ("run", pa.binary()), ("places", pa.list_(pa.struct([("piece", pa.int32()), ("place", pa.int32())]))),
])


def _join_edges(batches):
    """Finish the nodes that reach over partitions, from one row of edges per partition."""
    pieces = sorted((row for batch in batches for row in batch.to_pylist()), key=lambda row: row["piece"])
    turns, words, openings = [], [], []
    for row in pieces:
        for side, edge in enumerate(row["edges"]):
            turns.append(edge["turns"])
            words.append(edge["words"])
            openings.append({
                part["depth"]: Part(
                    *(part[name] for name in _PART_TYPE.names[1:]),
                    places=({"piece": row["piece"], "place": -1 - part["depth"] if side else part["depth"]},),
                )
                for part in edge["parts"]
            })
    common = [0, *(common_turns(*pair) for pair in zip(turns, turns[1:]))]
    nodes = list(joined_nodes(openings, words, common, keep_open=False))
    parents = {child: node.part.first for node in nodes for child in node.below}
    rows = [
        {
            "conv_id": part.first, "depth": depth, "parent_conv_id": parents.get(number), "n_convs": part.members,
            "n_children": part.children, "n_leaves": part.leaves, "saved_tokens": part.saved,
            "ends_sha256": part.ends or (None if part.run else NO_MEMBERS), "run": part.run, "places": list(part.places),
        }
        for number, (depth, part, *_) in enumerate(nodes)
    ]
    for start in range(0, len(rows), 10_000):
        yield pa.RecordBatch.from_pylist(rows[start : start + 10_000], schema=_MERGED_TYPES)


def _hash_runs(batches):
    """Hash of each run of ids, read in order, one part in memory at a time."""
    current, code = None, None
    for batch in batches:
        done = []
        for run, ids in zip(batch.column(0), batch.column(1), strict=True):
            run = run.as_py()
            if run != current:
                done += [(current, code.hexdigest())] if code else []
                current, code = run, hashlib.sha256()
            else:
                code.update(b",")
            code.update(ids.as_buffer())
        yield pa.RecordBatch.from_arrays([pa.array([row[place] for row in done], kind) for place, kind in enumerate((pa.binary(), pa.string()))], names=["run", "ends"])
    if code:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([code.hexdigest()])], names=["run", "ends"])


def gather_turns(table: DataFrame) -> DataFrame:
    """One row per conversation of a table of turns: ``conv_id`` and ``turns``, an array of role and text.

    Turns are ordered by ``turn``, NULL first, and equal ones by role and text.  A
    NULL role or text counts as empty, repeated rows are turns of their own, and
    rows without ``conv_id`` are left out.
    """
    filled = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text")]
    rows = table.where("conv_id IS NOT NULL").select("conv_id", F.struct("turn", *filled).alias("row"))
    listed = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    return listed.select("conv_id", F.transform("rows", lambda row: F.struct(row["role"], row["text"])).alias("turns"))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Every distinct opening of the conversations, as nodes of a trie.

    ``conversations`` has one row per conversation: ``conv_id``, an integer that
    does not repeat, and ``turns``, an array of role and text.  Other columns are
    ignored.  A node at depth d stands for all conversations that begin with the
    same d turns; the root, at depth 0, for all of them, also those without turns
    (NULL or empty array).  Without conversations there is no node.

    Returns per node: ``conv_id`` (the smallest of its conversations) and ``depth``,
    which together name it, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves``, ``saved_tokens`` (words that need not be read again when
    everything shared in its subtree is read once) and ``ends_sha256`` (hash of the
    ids of the conversations that end there, in ascending order).

    A conversation travels as 16 bytes and a count per turn.  Copies of one
    conversation are told apart by their id when rows are dealt out, so a
    conversation that many repeat spreads over partitions.
    """
    def digest(turn):
        role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
        whole = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
        return F.substring(F.unhex(F.sha2(whole, 256)), 1, 16)

    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    rows = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.transform(turns, digest).alias("digests"),
        F.transform(turns, lambda turn: words_in(turn["text"]).cast("int")).alias("words"),
    )
    ordered = rows.repartitionByRange("digests", "conv_id").sortWithinPartitions("digests", "conv_id")
    pieces = checkpoint(ordered.mapInArrow(_join_partition, _PIECES))

    edges = pieces.where("edges IS NOT NULL").select("piece", "edges").repartition(1)
    merged = checkpoint(edges.mapInArrow(_join_edges, _MERGED))
    runs = pieces.where("run IS NOT NULL").repartition("run").sortWithinPartitions("run", "piece").select("run", "ids")
    merged_nodes = merged.join(runs.mapInArrow(_hash_runs, "run binary, ends string"), "run", "left")

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    finished = pieces.where("conv_id IS NOT NULL")
    parents = merged.select(F.inline("places"), F.col("conv_id").alias("above")).withColumnRenamed("place", "parent_place")
    below_edges = finished.where("parent_place IS NOT NULL").drop("parent_conv_id").join(parents, ["piece", "parent_place"])
    nodes = (
        finished.where("parent_place IS NULL").select(*columns)
        .union(below_edges.withColumnRenamed("above", "parent_conv_id").select(*columns))
        .union(merged_nodes.withColumn("ends_sha256", F.coalesce("ends_sha256", "ends")).select(*columns))
    )
    return nodes.withColumn("depth", F.col("depth").cast("long"))
