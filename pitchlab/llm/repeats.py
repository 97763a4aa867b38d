"""Find every window of words or bytes that occurs more than once in a corpus.

Comparing all windows would move several times the corpus. Three levels avoid that:

1. **Seeds.** Each window's own content picks a short stretch inside it, so equal
   windows pick equal stretches. Windows with one seed form a run; a seed that
   occurs once rules out its whole run. A run whose entire text occurs again is
   repeated as a whole.
2. **Blocks.** What is left are runs at the edges of repeated passages. They are
   cut into blocks and judged in the same way, by the stretch that a block's
   windows share and by all that they cover.
3. **Windows.** Blocks that are still open are judged window by window.

Each level groups and joins narrow rows on hashes, so no group of copies is ever
gathered in one task. Texts are identified by their content: copies share a key,
and repeated rows, null ids or repeated ids do not matter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlab.llm.batches import as_bytes, slabs
from pitchlab.llm.rolling import Layout, seeded_runs, split_runs
from pitchlab.llm.storage import stored

RUN = "key binary, first int, last int, place int, seed long, whole long"
CONTEXT = "key binary, first int, last int, place int, body binary"

#: Places to look at again are sent to all executors up to this estimated size, and joined by a shuffle beyond it.
BROADCAST_BYTES, ROW_BYTES, RUN_BYTES = 64 << 20, 80, 40

Batches = Iterator[pa.RecordBatch]


def text_key(text: str = "text"):
    """16 bytes that identify a text by its content; a null counts as empty."""
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))


def repeated_runs(texts: DataFrame, unit: str, window: int, seed: int, blocks: tuple[int, ...]) -> DataFrame:
    """Runs of repeated windows: ``key, first, last`` (window starts, in units of the text).

    ``texts`` has ``key`` (see ``text_key``) and ``text``. A window of ``window``
    units counts as repeated if its content also starts anywhere else, in the same
    text or in another row, copies included. ``blocks`` are the sizes of the levels
    after the first and end with 1. Texts shorter than a window have no runs.
    """
    found = _settled(texts.mapInArrow(_first_runs(unit, window, seed), RUN))
    repeated = [found.where("repeated").select("key", "first", "last")]
    wanted = stored(found.where("open").groupBy("key").agg(F.collect_set(F.struct("first", "last", "place")).alias("runs")))
    rows, runs = wanted.agg(F.count("*"), F.coalesce(F.sum(F.size("runs")), F.lit(0))).first()
    if rows * ROW_BYTES + runs * RUN_BYTES <= BROADCAST_BYTES:
        wanted = F.broadcast(wanted)
    bodies = texts.join(wanted, "key").mapInArrow(_contexts(unit, window), CONTEXT)
    contexts = stored(bodies.dropDuplicates(["key", "place"]))
    level = contexts
    for block in blocks:
        found = _settled(level.mapInArrow(_blocks(unit, window, block), RUN))
        still = found.where("open").select("key", "place", F.col("first").alias("from"), F.col("last").alias("to"))
        level = contexts.join(still, ["key", "place"])
        repeated.append(found.where("repeated").select("key", "first", "last"))
    result = repeated[0]
    for more in repeated[1:]:
        result = result.unionByName(more)
    return result


def with_repeats(docs: DataFrame, text: str, unit: str, window: int, seed: int, blocks: tuple[int, ...]) -> DataFrame:
    """``docs`` with ``_repeats``, the repeated runs of each row's text (null: none)."""
    keyed = docs.withColumn("_key", text_key(text))
    texts = keyed.select(F.col("_key").alias("key"), F.col(text).alias("text"))
    runs = repeated_runs(texts, unit, window, seed, blocks)
    by_text = runs.groupBy(F.col("key").alias("_key")).agg(F.collect_set(F.struct("first", "last")).alias("_repeats"))
    return keyed.join(by_text, "_key", "left").drop("_key")


def covered(runs: list[dict] | None, units: int, window: int) -> np.ndarray:
    """Which of a text's units lie in a repeated window."""
    if not runs:
        return np.zeros(units, dtype=bool)
    change = np.zeros(units + 1, dtype=np.int64)
    np.add.at(change, [run["first"] for run in runs], 1)
    np.add.at(change, [run["last"] + window for run in runs], -1)
    return np.cumsum(change[:-1]) > 0


def _settled(runs: DataFrame) -> DataFrame:
    """Runs that are repeated as a whole, and those that a further level must look into.

    Runs whose seed occurs once are dropped. If all runs with a seed have one text,
    they are repeated. Otherwise each text counts by itself, and one copy of each
    stays open, to be compared with the others. The counts are stored before they
    are joined, so that Spark can split the rows of a very common seed over tasks.
    """
    seeds = runs.groupBy("seed").agg(F.count("*").alias("runs"), F.min("whole").alias("low"), F.max("whole").alias("high"))
    alike = (F.col("low") == F.col("high")).alias("alike")
    shared = stored(runs.join(stored(seeds.where("runs > 1")), "seed").select(*runs.columns, alike))
    mixed, member = shared.where("not alike"), F.struct("key", "first")
    texts = mixed.groupBy("seed", "whole").agg(F.count("*").alias("copies"), F.min(member).alias("one"))
    place = ["key", "first", "last", "place"]
    judged = mixed.join(stored(texts), ["seed", "whole"]).select(*place, (F.col("copies") > 1).alias("repeated"), (F.col("one") == member).alias("open"))
    return shared.where("alike").select(*place, F.lit(True).alias("repeated"), F.lit(False).alias("open")).unionByName(judged)


def _table(schema: list[tuple[str, pa.DataType]], columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(values, type=kind) for (_, kind), values in zip(schema, columns, strict=True)],
        names=[name for name, _ in schema],
    )


KINDS = [
    ("key", pa.binary()), ("first", pa.int32()), ("last", pa.int32()), ("place", pa.int32()),
    ("seed", pa.int64()), ("whole", pa.int64()),
]


def _first_runs(unit: str, window: int, seed: int) -> Callable[[Batches], Batches]:
    def mapped(batches: Batches) -> Batches:
        for batch in batches:
            for slab in slabs(batch):
                layout = Layout(as_bytes(slab["text"]), unit)
                runs = seeded_runs(layout.codes, layout.bounds, window, seed)
                owner, start = runs["owner"], layout.bounds[runs["owner"]]
                keys = slab["key"].take(pa.array(owner))
                places = [(runs[name] - start).astype(np.int32) for name in ("first", "last", "place")]
                yield _table(KINDS, [keys, *places, runs["seed"], runs["whole"]])

    return mapped


def _contexts(unit: str, window: int) -> Callable[[Batches], Batches]:
    kinds = [*KINDS[:4], ("body", pa.binary())]

    def mapped(batches: Batches) -> Batches:
        for batch in batches:
            for slab in slabs(batch):
                layout = Layout(as_bytes(slab["text"]), unit)
                rows = []
                for at, (key, runs) in enumerate(zip(slab["key"].to_pylist(), slab["runs"].to_pylist(), strict=True)):
                    base = layout.bounds[at]
                    for run in runs:
                        first, last = base + run["first"], base + run["last"]
                        body = layout.data[layout.starts[first] : layout.ends[last + window - 1]].tobytes()
                        rows.append((key, run["first"], run["last"], run["place"], body))
                if rows:
                    yield _table(kinds, list(zip(*rows, strict=True)))

    return mapped


def _blocks(unit: str, window: int, block: int) -> Callable[[Batches], Batches]:
    def mapped(batches: Batches) -> Batches:
        for batch in batches:
            for slab in slabs(batch, "body"):
                layout = Layout(slab["body"].to_pylist(), unit)
                first, last, place = (slab[name].to_numpy().astype(np.int64) for name in ("first", "last", "place"))
                shift = layout.bounds[:-1] - first
                low, high = (slab[name].to_numpy() if name in slab.schema.names else old for name, old in (("from", first), ("to", last)))
                runs = split_runs(layout, low + shift, high + shift, place + shift, window, block)
                owner = runs["owner"]
                places = [(values - shift[owner]).astype(np.int32) for values in (runs["first"], runs["last"], (place + shift)[owner])]
                yield _table(KINDS, [slab["key"].take(pa.array(owner)), *places, runs["seed"], runs["whole"]])

    return mapped
