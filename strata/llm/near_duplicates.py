"""Exact set-similarity self-join over word shingles, by grouped prefixes.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold.  The join never
compares a document with the whole corpus:

1. **Group.** Documents whose sorted shingles agree in size, prefix and digest form one group; from here on
   a group of copies, however large, is one row.
2. **Filter.** With all shingles in one global order, rarest first, linked groups share a shingle of their
   prefixes.  Groups meet in the task of each prefix shingle, where sizes, places and a 256-bit parity sketch
   rule out pairs that cannot reach the threshold; an outline, a parity sketch as long as the set, then rules out
   pairs of long texts.  No filter loses a link.
3. **Verify.** Whole shingle sets of the remaining pairs are compared exactly.
4. **Expand.** Every document takes the component of its group.

Links are wanted for their components, so a first pass verifies only each group's closest partner; the
second pass takes all remaining pairs of groups that are still in different components.  A dense cluster
then costs about one comparison per member instead of one per pair, and no link between components is lost.
A shingle that very many groups share is split into blocks for separate tasks: at random in the first pass, and in
the second so that every group outside the shingle's largest component meets all others.

* A text with fewer words than a shingle is one shingle as a whole; null, empty and blank texts have no
  shingles and link with nothing.
* Rows sharing an id are one node: links of any of them connect it.  Rows without an id are told apart by text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm import text_scan
from strata.llm.common import documents, stored, text_or_empty

SKETCH_WORDS = 4  # 64 bits each
# Counters of the shingle-frequency table.  It only decides the global order, so collisions cost time, never
# results, and its size stays fixed whatever the corpus.
COUNTERS = 1 << 16

# Documents without an id get one from their text, beyond all real ids.
NO_ID_FROM = 1 << 62

# Groups under one shingle that a task compares with each other.
BLOCK_GROUPS = 4096

_SKETCH = [f"s{i}" for i in range(SKETCH_WORDS)]
_SIGNATURE = T.StructType([T.StructField("n_shingles", T.IntegerType()), T.StructField("d1", T.LongType()),
                           T.StructField("d2", T.LongType()), T.StructField("prefix", T.ArrayType(T.LongType())),
                           *[T.StructField(s, T.LongType()) for s in _SKETCH], T.StructField("outline", T.BinaryType())])


def _node(id_column: str, text: str) -> Column:
    return F.coalesce(F.col(id_column).cast("long"), F.shiftrightunsigned(F.xxhash64(text_or_empty(text)), 2) + NO_ID_FROM)


def shingle_sets(part: text_scan.Slice, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text in a slice, and the index of the text each belongs to.

    A shingle is a 56-bit hash below a byte that falls with its length, so that in ascending order the longest
    come first: long words are rare words.
    """
    spaces = text_scan.SPACE[part.data]
    starts, ends = part.runs(~spaces)
    words, owner = part.hashes(starts, ends, fold=True), part.owner(starts)
    letters = np.concatenate([[0], np.cumsum(ends - starts)])
    ranked = lambda values, at, length: (values >> np.uint64(8)) | (
        (255 - np.minimum(letters[at + length] - letters[at], 255)).astype(np.uint64) << np.uint64(56))
    hashes, first = text_scan.window_hashes(words, owner, width)
    hashes, owners = [ranked(hashes, first, width)], [owner[first]]
    counts = np.bincount(owner, minlength=len(part))
    for length in range(1, width):
        short, at = text_scan.window_hashes(words, owner, length)
        whole = counts[owner[at]] == length
        hashes.append(ranked(text_scan.mix(short[whole] + np.uint64(length)), at[whole], length))
        owners.append(owner[at][whole])
    hashes, owners = np.concatenate(hashes), np.concatenate(owners)
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[new], owners[new]


def _count_shingles(width: int):
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in text_scan.slices(batch.column(0)):
                total += np.bincount((shingle_sets(part, width)[0] % COUNTERS).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], names=["counter", "n"])
    return counts


def _frequency_levels(docs: DataFrame, width: int) -> np.ndarray:
    """How common the shingles of each counter are, as a power of two of the average counter."""
    counted = docs.select("text").mapInArrow(_count_shingles(width), "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    counts = np.zeros(COUNTERS)
    for counter, n in counted.collect():  # at most COUNTERS rows
        counts[counter] = n
    return np.log2(1 + counts / max(counts.mean(), 1)).round().astype(np.uint8)


def _outlines(hashes: np.ndarray, owner: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """A parity sketch of each set with about a bit per shingle; its length is a power of two."""
    bits = 1 << np.ceil(np.log2(np.maximum(sizes, 64))).astype(np.int64)
    ends = np.cumsum(bits)
    place = (ends - bits)[owner] + (text_scan.mix(hashes) & (bits[owner] - 1).astype(np.uint64)).astype(np.int64)
    packed = np.packbits((np.bincount(place, minlength=ends[-1]) & 1).astype(np.uint8)).tobytes()
    return [packed[a:b] for a, b in zip(((ends - bits) // 8).tolist(), (ends // 8).tolist(), strict=True)]


@F.arrow_udf(T.LongType())
def _outline_distance(left: pa.Array, right: pa.Array) -> pa.Array:
    """At least so many shingles are in one of two sets only.  The longer outline is folded to the shorter."""
    distances = []
    for pair in zip(left.to_pylist(), right.to_pylist(), strict=True):
        a, b = sorted((np.frombuffer(x, np.uint8) for x in pair), key=len)
        while len(b) > len(a):
            b = b[:len(b) // 2] ^ b[len(b) // 2:]
        distances.append(int(np.bitwise_count(a ^ b).sum()))
    return pa.array(distances, pa.int64())


def _signatures(width: int, percent: int, levels: np.ndarray):
    """A column function: size, digest, prefix in the global order, and parity sketches of each text's shingles."""
    @F.arrow_udf(_SIGNATURE)
    def signature(text: pa.Array) -> pa.Array:
        columns: list[list[np.ndarray]] = [[] for _ in _SIGNATURE]
        for part in text_scan.slices(text):
            hashes, owner = shingle_sets(part, width)
            n = len(part)
            sizes = np.bincount(owner, minlength=n)
            begin = np.cumsum(sizes) - sizes
            added = np.concatenate([np.zeros(1, np.uint64), np.cumsum(text_scan.mix(hashes), dtype=np.uint64)])
            squared = np.concatenate([np.zeros(1, np.uint64), np.cumsum(text_scan.mix(hashes ^ np.uint64(0xA5A5A5A5)), dtype=np.uint64)])
            length = np.where(sizes > 0, sizes - -(-percent * sizes // 100) + 1, 0)
            order = np.lexsort((hashes, levels[hashes % COUNTERS], owner))
            rank = np.arange(len(hashes)) - np.repeat(begin, sizes)
            prefix = hashes[order][rank < length[owner]]
            bits = SKETCH_WORDS * 64
            parity = np.bincount(owner * bits + (text_scan.mix(hashes) % bits).astype(np.int64), minlength=n * bits) & 1
            sketch = np.packbits(parity.astype(np.uint8)).view(np.int64).reshape(n, SKETCH_WORDS)
            whole = lambda sums: (sums[begin + sizes] - sums[begin]).view(np.int64)
            for values, column in zip([sizes.astype(np.int32), whole(added), whole(squared), (length, prefix), *sketch.T, _outlines(hashes, owner, sizes)], columns, strict=True):
                column.append(values)
        lengths = np.concatenate([np.zeros(0, np.int64), *[x[0] for x in columns[3]]])
        prefixes = np.concatenate([np.zeros(0, np.uint64), *[x[1] for x in columns[3]]]).view(np.int64)
        arrays = [pa.array(np.concatenate([np.zeros(0, np.int64), *c])) for i, c in enumerate(columns[:-1]) if i != 3]
        prefix = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), prefixes)
        outline = pa.array([x for part in columns[-1] for x in part], pa.binary())
        return pa.StructArray.from_arrays([arrays[0].cast(pa.int32()), *arrays[1:3], prefix, *arrays[3:], outline], names=_SIGNATURE.names)
    return signature


def _close_pairs(percent: int, closest: bool):
    """Pairs of groups under one shingle that pass the size and sketch filters.

    Batches come sorted by (token, size).  With ``closest``, a row is paired with its nearest partner only;
    otherwise with every partner of another component.
    """
    def pairs_of(rows: dict[str, np.ndarray]) -> pa.RecordBatch:
        token, size, group, component = rows["token"], rows["size"].astype(np.int64), rows["id"], rows["component"]
        place = rows["place"].astype(np.int64)
        sketch = np.stack([rows[s].view(np.uint64) for s in _SKETCH], axis=1)
        at, step = np.arange(len(token)), 0
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        best, partner = np.full(len(token), 1 << 30), np.full(len(token), -1)
        while len(at):
            step += 1
            at = at[at >= step]
            before = at - step
            near = (token[at] == token[before]) & (100 * size[before] >= percent * size[at])
            at, before = at[near], before[near]
            both = size[at] + size[before]
            allowed = both - 2 * -(-percent * both // (100 + percent))
            # The first shingle that linked sets share has few others before it, as those are in one set only.
            reached = (place[at] <= size[at] - (both - allowed) // 2) & (place[before] <= size[before] - (both - allowed) // 2)
            distance = np.bitwise_count(sketch[at] ^ sketch[before]).sum(axis=1, dtype=np.int64)
            fits = reached & (distance <= allowed) & (component[at] != component[before])
            if closest:
                fits &= distance < best[at]
                best[at[fits]], partner[at[fits]] = distance[fits], before[fits]
            elif fits.any():
                found.append((at[fits], before[fits], distance[fits]))
        if closest:
            a = np.flatnonzero(partner >= 0)
            b, distance = partner[a], best[a]
        else:
            a, b, distance = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*found, strict=True) if found else ([], [], [])))
        a, b = group[a], group[b]
        return pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b)), pa.array(distance.astype(np.int32))],
                                          names=["a", "b", "distance"])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_tokens(batches):
            yield pairs_of(rows)
    return pairs


def _whole_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """Regroup batches sorted by token so that no token is cut in two."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        if not batch.num_rows:
            continue
        tokens = batch.column("token").to_numpy()
        if tokens[-1] != current:
            last = int(np.searchsorted(tokens, tokens[-1]))
            yield _columns([*held, batch.slice(0, last)])
            held, current, batch = [], tokens[-1], batch.slice(last)
        held.append(batch)
    if held:
        yield _columns(held)


def _columns(batches: list[pa.RecordBatch]) -> dict[str, np.ndarray]:
    table = pa.Table.from_batches(batches)
    return {name: table.column(name).to_numpy() for name in table.column_names}


@F.arrow_udf(T.LongType())
def _overlap(left: pa.Array, right: pa.Array) -> pa.Array:
    sets = [[np.frombuffer(x, np.uint64) for x in column.to_pylist()] for column in (left, right)]
    return pa.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*sets, strict=True)], pa.int64())


def _set_column(width: int):
    @F.arrow_udf(T.BinaryType())
    def shingles(text: pa.Array) -> pa.Array:
        out: list[bytes] = []
        for part in text_scan.slices(text):
            hashes, owner = shingle_sets(part, width)
            ends = np.cumsum(np.bincount(owner, minlength=len(part)))
            out += [x.tobytes() for x in np.split(hashes, ends[:-1])]
        return pa.array(out, pa.binary())
    return shingles


def _verified(pairs: DataFrame, outlines: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole shingle sets reach the threshold."""
    side = lambda name: outlines.select(F.col("id").alias(name), F.col("size").alias(f"size_{name}"), F.col("outline").alias(f"outline_{name}"))
    sizes = F.col("size_a") + F.col("size_b")
    allowed = sizes - 2 * F.ceil(percent * sizes / (100 + percent))
    pairs = stored(pairs.join(side("a"), "a").join(side("b"), "b")
                   .where(_outline_distance("outline_a", "outline_b") <= allowed).select("a", "b").distinct(), "pairs")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = stored(texts.join(needed, "id", "left_semi").select("id", _set_column(width)("text").alias("shingles")), "shingle-sets")
    part = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"set_{name}"))
    shared = _overlap("set_a", "set_b")
    size = lambda column: F.octet_length(column) / 8
    both = pairs.join(part("a"), "a").join(part("b"), "b").select("a", "b", (size("set_a") + size("set_b")).alias("sizes"), shared.alias("shared"))
    return both.where(F.col("shared") * (100 + percent) >= percent * F.col("sizes")).select("a", "b")


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest connected id) for every id in the links (``a``, ``b``).

    Every round gives each node the smallest label around it and then that label's own label, so chains
    halve.  Rounds are stored tables; nothing is collected.
    """
    edges = stored(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = stored(edges.groupBy(F.col("a").alias("id")).agg(F.least(F.min("a"), F.min("b")).alias("component")), "components")
    while True:
        around = (edges.join(labels.select(F.col("id").alias("b"), "component"), "b")
                  .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("seen")))
        low = labels.join(around, "id").select("id", "component", F.least("component", "seen").alias("low"))
        jump = labels.select(F.col("id").alias("low"), F.col("component").alias("next"))
        moved = stored(low.join(jump, "low").select("id", F.col("component").alias("old"), F.least("low", "next").alias("component")),
                       "components")
        labels = moved.select("id", "component")
        if moved.where("old != component").isEmpty():
            return labels


def _in_block(number: Column) -> Column:
    """What a block of a split shingle goes by in place of its token."""
    return F.xxhash64("token", number)


def _random_blocks(shared: DataFrame, block_groups: int) -> DataFrame:
    """Rows of shingles that more than ``block_groups`` groups share, dealt into blocks that differ by shingle."""
    number = F.pmod(F.xxhash64("id", "token"), F.ceil(F.col("n") / block_groups))
    return shared.withColumn("token", F.when(F.col("n") > block_groups, _in_block(number)).otherwise(F.col("token")))


def _meeting_blocks(common: DataFrame, block_groups: int) -> DataFrame:
    """Rows of such shingles in blocks where any two groups of different components meet at least once.

    The largest component is dealt among the blocks and all other groups go to each of them.  Shingles whose groups
    are all in one component have nothing left to compare.
    """
    largest = (common.groupBy("token", "component").agg(F.count("*").alias("members"))
               .groupBy("token").agg(F.max_by("component", F.struct("members", "component")).alias("largest"), F.count("*").alias("components"))
               .where("components > 1").select("token", "largest"))
    blocks = F.ceil(F.col("n") / block_groups)
    one = F.array(F.pmod(F.xxhash64("id"), blocks))
    numbers = F.when(F.col("component") == F.col("largest"), one).otherwise(F.sequence(F.lit(0).cast("long"), blocks - 1))
    return (common.join(largest, "token").withColumn("block", F.explode(numbers))
            .withColumn("token", _in_block(F.col("block"))).select(*common.columns))


def near_duplicate_components(docs: DataFrame, id_column: str = "doc_id", text: str = "text", width: int = 5,
                              percent: int = 80, block_groups: int = BLOCK_GROUPS) -> DataFrame:
    """One row per input row: ``id``, ``n_shingles`` and ``component``, the smallest id it is linked to.

    Documents link when their sets of ``width``-word shingles (A-Z lower-cased) have a Jaccard similarity of
    at least ``percent`` / 100.
    """
    texts = docs.select(_node(id_column, text).alias("id"), text_or_empty(text).alias("text"))
    signature = _signatures(width, percent, _frequency_levels(texts, width))
    signed = stored(texts.select("id", F.xxhash64("text").alias("version"), signature("text").alias("s"))
                    .select("id", "version", "s.*"), "signatures")

    same = ["n_shingles", "d1", "d2"]
    groups = stored(signed.where("n_shingles > 0").groupBy(*same).agg(
        F.min("id").alias("group"), F.min_by(F.struct("prefix", *_SKETCH, "outline"), "id").alias("lead")), "shingle-groups")
    outlines = groups.select(F.col("group").alias("id"), F.col("n_shingles").alias("size"), "lead.outline")
    tokens = groups.select(F.posexplode("lead.prefix").alias("place", "token"), F.col("n_shingles").alias("size"), F.col("group").alias("id"),
                           F.col("group").alias("component"), *[F.col("lead")[s].alias(s) for s in _SKETCH])
    counts = stored(tokens.groupBy("token").agg(F.count("*").alias("n")).where("n > 1"), "shingle-counts")
    shared = stored(tokens.join(counts, "token"), "shared-shingles")

    by_token = lambda rows: rows.select(tokens.columns).repartition("token").sortWithinPartitions("token", "size", "id")
    pairs = "a long, b long, distance int"
    nearest = (by_token(_random_blocks(shared, block_groups)).mapInArrow(_close_pairs(percent, closest=True), pairs)
               .groupBy("a").agg(F.min_by("b", F.struct("distance", "b")).alias("b")))
    first = connected_components(_verified(nearest, outlines, texts, width, percent))
    labelled = lambda rows: (rows.drop("component").join(first, "id", "left")
                             .withColumn("component", F.coalesce("component", "id")).select(shared.columns))
    common = stored(labelled(shared.where(F.col("n") > block_groups)), "common-shingles")
    apart = labelled(shared.where(F.col("n") <= block_groups)).union(_meeting_blocks(common, block_groups))
    rest = by_token(apart).mapInArrow(_close_pairs(percent, closest=False), pairs).select("a", "b").distinct()
    links = _verified(rest, outlines, texts, width, percent).union(first)

    # An id that stands for several different texts ties their groups together.
    several = signed.where("n_shingles > 0").groupBy("id").agg(F.min("d1").alias("low"), F.max("d1").alias("high")).where("low != high")
    ties = signed.join(several, "id", "left_semi").join(groups, same).select("id", "group")
    components = connected_components(links.union(ties))

    labels = groups.select(*same, "group").join(components, F.col("group") == F.col("id"), "left").select(
        *same, F.coalesce("component", "group").alias("component"))
    return signed.select("id", *same).join(stored(labels, "group-components"), same, "left").select(
        "id", F.col("n_shingles").cast("long").alias("n_shingles"), F.coalesce("component", "id").alias("component"))


def one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates: of each component the row with the smallest id stays.

    Rows repeating that id are the same document and one of them stays, unless no text has shingles.
    Documents without shingles always stay.
    """
    found = stored(near_duplicate_components(docs, id_column, text, width, percent), "near-duplicates")
    gone = found.where("id != component").select("id").distinct()
    rows = docs.select(F.struct("*").alias("row"), _node(id_column, text).alias("id")).join(gone, "id", "left_anti")
    repeated = found.where("n_shingles > 0").groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select("id")
    if repeated.isEmpty():
        return rows.select("row.*")
    once = rows.join(repeated, "id", "left_semi").groupBy("id").agg(F.first("row").alias("row"))
    return rows.join(repeated, "id", "left_anti").select("row.*").union(once.select("row.*"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's number of 3-word shingles and its component under 90% Jaccard similarity."""
    found = near_duplicate_components(documents(spark, root), width=3, percent=90)
    real = lambda column: F.when(F.col(column) < NO_ID_FROM, F.col(column))
    return found.select(real("id").alias("doc_id"), "n_shingles", real("component").alias("component_id"))
