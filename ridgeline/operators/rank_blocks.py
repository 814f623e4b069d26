"""Ranks until they settle, with the links packed into blocks of arrays.

Nodes are dealt to parts by hash. A part keeps the links of its nodes as integer arrays, so that no
iteration sends node names. It adds up what its nodes pass on to one destination, a *slot*, and
sends the sums of its slots in a fixed order. Sums are whole multiples of a small binary fraction
(2^-40 for up to four million nodes), and only the difference from the sum sent before is passed
on. Such differences add up exactly, so errors do not grow over the iterations, and as the ranks
settle the differences become short numbers that compress well.

A source with very many links would fill its part. The links of such *hubs* stay with their
destinations. There are fewer hubs than parts, and their ranks are handed to every task.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.operators.graph import DAMPING, TELEPORT, fixed_partitions
from ridgeline.session import checkpoint

LINKS_PER_PART = 2_000_000
WRITE_EVERY = 10
STATE = -1                       # the sender of a part's own sums

_NAMED = pa.schema([("part", pa.int32()), ("sender", pa.int32()), ("names", pa.list_(pa.string())), ("block", pa.binary())])
_MESSAGE = pa.schema([("part", pa.int32()), ("sender", pa.int32()), ("sums", pa.binary()), ("ended", pa.binary()),
                      ("moved", pa.int64()), ("change", pa.float64()), ("hubs", pa.list_(pa.float64()))])
_MESSAGE_SQL = "part INT, sender INT, sums BINARY, ended BINARY, moved BIGINT, change DOUBLE, hubs ARRAY<DOUBLE>"


def pack(values: np.ndarray) -> bytes:
    """64-bit integers as bytes; small ones, of either sign, take little room."""
    folded = ((values << 1) ^ (values >> 63)).view(np.uint8).reshape(-1, 8)
    return pa.compress(np.ascontiguousarray(folded.T), codec="zstd", asbytes=True)


def unpack(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, size * 8, codec="zstd", asbytes=True), np.uint8).reshape(8, size)
    folded = np.ascontiguousarray(planes.T).view(np.uint64).ravel()
    return (folded >> np.uint64(1)).view(np.int64) ^ -(folded & np.uint64(1)).view(np.int64)


def _encode(column: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    coded = pa.concat_arrays(column.chunks or [pa.array([], column.type)]).dictionary_encode(null_encoding="encode")
    return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def _name_slots(parts: int) -> Callable[[tuple[pa.Scalar, ...], pa.Table], pa.Table]:
    """A part's links as arrays, and for every part the names of the destinations sent to it."""
    def name(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        links, hub_links, hubs = (rows.filter(pc.equal(rows["kind"], kind)) for kind in ("link", "hub link", "hub"))
        source, sources = _encode(links["src"])
        target, targets = _encode(links["dst"])
        times, to = links["times"].to_numpy(), np.zeros(len(targets), np.int32)
        to[target] = links["to"].to_numpy()
        order = np.argsort(to, kind="stable")
        slot = np.empty(len(order), np.int32)
        slot[order] = np.arange(len(order))
        bounds = np.searchsorted(to[order], np.arange(parts + 1))
        block = {"source": source.astype(np.int32), "slot": slot[target], "times": times.astype(np.float32 if times.max(initial=0) < 1 << 24 else float),
                 "bounds": bounds, "degree": np.concatenate([np.bincount(source, times, len(sources)), hubs["degree"].to_numpy()]),
                 "own_hubs": hubs["hub"].to_numpy(), "hub": hub_links["hub"].to_numpy(),
                 "hub_share": hub_links["times"].to_numpy() / hub_links["degree"].to_numpy()}
        sent = np.flatnonzero(np.diff(bounds))
        names = pa.concat_arrays([sources, *hubs["src"].chunks, *hub_links["dst"].chunks, targets.take(pa.array(order))])
        own = len(names) - len(order)
        offsets = pa.array(np.concatenate([[0, own], own + bounds[sent + 1]]).astype(np.int32))
        return pa.table([pa.array([key[0].as_py(), *sent], pa.int32()), pa.array([key[0].as_py()] * (len(sent) + 1), pa.int32()),
                         pa.ListArray.from_arrays(offsets, names), pa.array([pickle.dumps(block), *[None] * len(sent)], pa.binary())], schema=_NAMED)

    return name


def _place_slots(parts: int) -> Callable[[tuple[pa.Scalar, ...], pa.Table], pa.Table]:
    """Number a part's nodes, its sources first, and look up the places of all slots sent to it."""
    def place(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.take(np.lexsort((rows["sender"].to_numpy(), rows["block"].is_null().to_numpy())))
        packed, sizes = rows["block"][0].as_py(), pc.list_value_length(rows["names"]).to_numpy()
        none = np.zeros(0, np.int64)
        block = pickle.loads(packed) if packed else dict.fromkeys(("source", "slot", "times", "degree", "own_hubs", "hub", "hub_share"), none) | {
            "bounds": np.zeros(parts + 1, np.int64)}
        places, names = _encode(pc.list_flatten(rows["names"]))
        first = 1 if packed else 0
        own, n = int(sizes[:first].sum()), len(block["degree"])
        block |= {"hub_place": places[n:own], "places": places[own:], "starts": np.concatenate([[0], np.cumsum(sizes[first:])]),
                  "senders": rows["sender"].to_numpy()[first:], "degree": np.concatenate([block["degree"], np.zeros(len(names) - n)])}
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "names": pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), names),
                         "nodes": pa.array([len(names)], pa.int64()), "block": pa.array([pickle.dumps(block)], pa.binary())})

    return place


def _ranks(block: dict, iteration: int, total: np.ndarray, live: np.ndarray, hubs: np.ndarray, unit: float) -> tuple[np.ndarray, np.ndarray]:
    """Which nodes are ranked, and their ranks (0 for others). ``live``: the slots that a ranked node sends to."""
    if iteration == 0:
        ranked = block["degree"] > 0
        return ranked, ranked.astype(float)
    received, n = total * unit, len(total)
    ranked = live > 0
    if len(block["hub"]):
        from_hubs = hubs[block["hub"]]
        received = received + np.bincount(block["hub_place"], np.nan_to_num(from_hubs) * block["hub_share"], n)
        ranked = ranked | (np.bincount(block["hub_place"], ~np.isnan(from_hubs), n) > 0)
    return ranked, np.where(ranked, TELEPORT + DAMPING * received, 0.0)


def _state(rows: pa.Table, n: int) -> tuple[np.ndarray, np.ndarray]:
    own = rows.filter(pc.equal(rows["sender"], STATE))
    return unpack(own["sums"][0].as_py(), n), unpack(own["ended"][0].as_py(), n)


def _iterate(iteration: int, before: np.ndarray, now: np.ndarray, unit: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """One iteration of a part: add what it received and send what has changed. ``before`` and ``now``:
    the hubs' ranks two iterations ago and in the last one, NaN if unranked."""
    def step(blocks: pa.Table, received: pa.Table) -> pa.Table:
        part, block = blocks["part"][0].as_py(), pickle.loads(blocks["block"][0].as_py())
        n, slots, starts, bounds = len(block["degree"]), len(block["slot"]) and int(block["bounds"][-1]), block["starts"], block["bounds"]

        def sums(ranks: np.ndarray) -> np.ndarray:
            passed = np.divide(ranks, block["degree"], out=np.zeros(n), where=block["degree"] > 0)
            return np.rint(np.bincount(block["slot"], passed[block["source"]] * block["times"], slots) / unit).astype(np.int64)

        def used(ranked: np.ndarray) -> np.ndarray:
            return np.bincount(block["slot"], ranked[block["source"]], slots) > 0

        if iteration == 0:
            total, live = np.zeros(n, np.int64), np.bincount(block["places"], minlength=n).astype(np.int64)
            ranked, ranks = _ranks(block, 0, total, live, now, unit)
            sent, ended, moved, change = sums(ranks), np.zeros(slots, bool), 0, 0.0
        else:
            total, live = _state(received, n)
            ranked_before, ranks_before = _ranks(block, iteration - 1, total, live, before, unit)
            number = {sender: i for i, sender in enumerate(block["senders"].tolist())}
            for sender, data, gone in zip(*(received[c].to_pylist() for c in ("sender", "sums", "ended"))):
                if sender != STATE:
                    i = number[sender]
                    place = block["places"][starts[i]:starts[i + 1]]          # no place twice
                    total[place] += unpack(data, len(place))
                    live[place[np.frombuffer(gone, np.int32)]] -= 1
            ranked, ranks = _ranks(block, iteration, total, live, now, unit)
            moved, both = int((ranked != ranked_before).sum()), ranked & ranked_before
            change = float(np.abs(ranks - ranks_before)[both].max(initial=0.0))
            sent = sums(ranks) - sums(ranks_before)
            ended = used(ranked_before) & ~used(ranked) if moved else np.zeros(slots, bool)
        own = block["own_hubs"]
        at = np.flatnonzero(block["degree"])[-len(own):] if len(own) else own      # hubs are the last sources
        out = [(part, STATE, pack(total), pack(live), moved, change,
                [x for hub, i in zip(own, at) for x in (float(hub), ranks[i] if ranked[i] else np.nan)])]
        for to in np.flatnonzero(np.diff(bounds)):
            piece, gone = sent[bounds[to]:bounds[to + 1]], np.flatnonzero(ended[bounds[to]:bounds[to + 1]]).astype(np.int32)
            if piece.any() or len(gone):
                out.append((to, part, pack(piece), gone.tobytes(), None, None, None))
        return pa.table([pa.array(column, kind.type) for column, kind in zip(zip(*out), _MESSAGE)], schema=_MESSAGE)

    return step


def _named_ranks(iteration: int, hubs: np.ndarray, unit: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def name(blocks: pa.Table, received: pa.Table) -> pa.Table:
        block = pickle.loads(blocks["block"][0].as_py())
        ranked, ranks = _ranks(block, iteration, *_state(received, len(block["degree"])), hubs, unit)
        names = pa.concat_arrays(pc.list_flatten(blocks["names"]).chunks)
        return pa.table({"node": names.filter(pa.array(ranked)), "rank": ranks[ranked]})

    return name


def _blocks(edges: DataFrame, parts: int, hubs: DataFrame) -> DataFrame:
    """``part, names, nodes, block``: one row for each part that has nodes."""
    part = lambda node: F.pmod(F.xxhash64(node), F.lit(parts)).cast("int")
    links = (edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("times")).join(F.broadcast(hubs), "src", "left")
             .select(F.when(F.col("hub").isNull(), part("src")).otherwise(part("dst")).alias("part"), part("dst").alias("to"), "src", "dst", "times",
                     F.when(F.col("hub").isNull(), "link").otherwise("hub link").alias("kind"), "hub", "degree"))
    own = hubs.select(part("src").alias("part"), F.lit(0).alias("to"), "src", F.lit(None).cast("string").alias("dst"), F.lit(0).cast("bigint").alias("times"),
                      F.lit("hub").alias("kind"), "hub", "degree")
    named = links.union(own).groupBy("part").applyInArrow(_name_slots(parts), "part INT, sender INT, names ARRAY<STRING>, block BINARY")
    return named.groupBy("part").applyInArrow(_place_slots(parts), "part INT, names ARRAY<STRING>, nodes BIGINT, block BINARY")


def settled_ranks(edges: DataFrame, tolerance: float, iterations: int, parts: int | None = None,
                  links_per_part: int = LINKS_PER_PART) -> tuple[int, DataFrame]:
    """The first iteration that ranks the same nodes as the one before with no rank moving by more than
    ``tolerance``, or else the last of ``iterations``, and its ``node, rank``.

    Ranks are those of :func:`ridgeline.operators.graph.rank_step`, from rank 1 for every source.
    Every tenth iteration is written to the checkpoint folder, so a lost executor costs ten at most.
    """
    spark = edges.sparkSession
    edges = edges.select("src", "dst").where("src is not null")
    degrees = checkpoint(edges.groupBy("src").agg(F.count(F.lit(1)).alias("degree")), "degrees")
    parts = parts or max(spark.sparkContext.defaultParallelism, -(-(degrees.agg(F.sum("degree")).first()[0] or 0) // links_per_part))
    large = degrees.where(F.col("degree") > links_per_part).collect()           # fewer than E / links_per_part
    hubs = spark.createDataFrame([(r["src"], i, r["degree"]) for i, r in enumerate(large)], "src STRING, hub INT, degree BIGINT")
    with fixed_partitions(spark, parts):
        blocks = _blocks(edges, parts, hubs).repartition(parts, "part").persist(StorageLevel.MEMORY_AND_DISK)
        nodes = blocks.agg(F.sum("nodes")).first()[0] or 0
        unit = 2.0 ** -min(40, 62 - int(nodes).bit_length())                   # all ranks together stay below the number of nodes
        own = blocks.select("part", "block").groupBy("part")
        state, kept, before, now = spark.createDataFrame([], _MESSAGE_SQL), [], np.zeros(len(large)), np.ones(len(large))
        for i in range(iterations + 1):
            state = own.cogroup(state.groupBy("part")).applyInArrow(_iterate(i, before, now, unit), _MESSAGE_SQL)
            if i % WRITE_EVERY == WRITE_EVERY - 1:
                state = checkpoint(state, "rank_state")
            else:
                kept.append(state.persist(StorageLevel.MEMORY_AND_DISK))
            seen = state.where(F.col("sender") == STATE).agg(F.sum("moved"), F.max("change"), F.flatten(F.collect_list("hubs"))).first()
            while len(kept) > 2:
                kept.pop(0).unpersist()
            if i and not seen[0] and (seen[1] or 0.0) <= tolerance:
                break
            if i < iterations:
                before, now = now, np.zeros(len(large))
                now[np.array(seen[2][::2], int)] = seen[2][1::2]
        named = blocks.groupBy("part").cogroup(state.where(F.col("sender") == STATE).groupBy("part"))
        ranks = checkpoint(named.applyInArrow(_named_ranks(i, now, unit), "node STRING, rank DOUBLE"), "ranks")
        for table in (*kept, blocks):
            table.unpersist()
    return i, ranks


cloudpickle.register_pickle_by_value(sys.modules[__name__])
