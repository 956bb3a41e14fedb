"""Documents linked by the overlap of their shingles: an exact join of sets.

Two sets link when their intersection is at least `percent` of their union.

Dealing out. Sets that link differ in few elements. Cut by hash into more
segments than that, they agree in one whole segment at least. Documents that share
the content of a segment are candidates and go to one task, others never meet.

Joining within a task uses relations between sets. An inverted index lists, for
each element from the rarest on, the sets that hold it, ordered by the element's
position in the set; all entries beyond the last useful position are skipped at
once. A set that is much like one already answered takes over its overlaps
and corrects them by the elements in which the two differ.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paireval.llm import blocks
from paireval.llm.components import components
from paireval.llm.frames import share, stored, text_bytes
from paireval.llm.words import SPACES, find_words, grams, mix, shingle_set

# A task compares sets of this weight at most: their shingles plus a constant for each set, as numbers of both cost memory.
TASK_WEIGHT = 600_000
SET_WEIGHT = 400
BUCKET_BYTES = 24 << 20
_TRIES = 4
_NONE = np.zeros(0, np.uint64)
COMMON = 4  # of 10,000 texts, and texts at least, that hold a common shingle
CELL_BITS = 24
_CELL_RANGES = 64
_CELL_WIDTH = (1 << CELL_BITS) // _CELL_RANGES
_CELLS_AT_ONCE = 2_000_000


def _all_sets(column: pa.Array, words_each: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingles of each text of a batch, one text after another, and where each text's begin."""
    words = find_words(*text_bytes(column), SPACES)
    all_grams = grams(words.hashes, words_each)
    parts = [
        all_grams[a : b - words_each + 1] if b - a >= words_each else shingle_set(words.hashes[a:b], words_each)
        for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())
    ]
    for part in parts:
        part.sort()
    elements = np.concatenate([_NONE, *parts])
    bounds = np.cumsum([0, *map(len, parts)])
    new = np.ones(len(elements), bool)
    new[1:] = elements[1:] != elements[:-1]
    new[bounds[:-1][np.diff(bounds) > 0]] = True
    return elements[new], np.append(0, np.cumsum(new))[bounds]


def _sets(column: pa.Array, words_each: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text of a batch."""
    elements, bounds = _all_sets(column, words_each)
    return [elements[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def size_classes(percent: int) -> np.ndarray:
    """First sizes of classes such that a set links only within its class and the two beside it."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(100 * starts[-1] // percent + 1)
    return np.array(starts)


def _segments_each(percent: int) -> float:
    """Segments per element of a set, as few as leave an eighth more of them filled than two linked sets can differ in.

    The fewer there are, the more elements stand in each, and the rarer sets that don't link agree in one.
    """
    needed = 1.125 * 2 * (100 - percent) / (100 + percent)
    each = needed
    for _ in range(50):
        each = needed / -math.expm1(-1 / each) if each else 0
    return each


def signatures(
    elements: np.ndarray, bounds: np.ndarray, percent: int, classes: np.ndarray, common: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of segments, of which two linked sets share at least one, and the index of the set that each belongs to.

    `elements` holds the sets one after another, `bounds` where each begins.

    A set signs for its own size class and, if it can link with a larger set there, for
    the next one. With at most d differing elements, at most d segments differ, so the
    first d + 1 that aren't empty suffice. A set with too few of them signs again
    with elements dealt anew; the last try adds one signature for all that still fail.

    The first try leaves out elements that are `common` in the corpus, which can't make two
    linked sets differ more. So texts that merely share a frequent line don't become candidates.
    """
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    rare = np.ones(len(elements), bool) if common is None else ~is_common(elements, common)
    first_deal = elements[rare], owner[rare]
    largest = 100 * sizes // percent
    own = np.searchsorted(classes, sizes, side="right") - 1
    hashes, owners = [_NONE], [np.zeros(0, np.int64)]
    for label, signs in ((own, sizes > 0), (own + 1, (sizes > 0) & (largest >= classes[own + 1]))):
        end = classes[label + 1] - 1
        most = (sizes + np.minimum(largest, end)) * (100 - percent) // (100 + percent)
        segments = np.where(most > 0, np.ceil(end * _segments_each(percent)), 1).astype(np.uint64)
        for attempt in range(_TRIES):
            if not attempt:
                dealt, of = first_deal
            else:
                again = signs[owner]
                dealt, of = mix(elements[again] + np.uint64(attempt)), owner[again]
                order = np.lexsort((dealt, of))
                dealt = dealt[order]
            if not signs.all():
                dealt, of = dealt[signs[of]], of[signs[of]]
            segment = ((dealt >> np.uint64(32)) * segments[of]) >> np.uint64(32)
            new = np.ones(len(dealt), bool)
            new[1:] = (segment[1:] != segment[:-1]) | (of[1:] != of[:-1])
            starts = np.flatnonzero(new)
            if len(starts):
                of = of[starts]
                content = np.add.reduceat(mix(dealt), starts) + segment[starts] * np.uint64(0x9E3779B97F4A7C15)
                content += (label[of] * _TRIES + attempt).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
                used = np.arange(len(of)) - np.searchsorted(of, of) <= most[of]
                hashes.append(content[used])
                owners.append(of[used])
                signs = signs & (np.bincount(of, minlength=len(sizes)) <= most)
            if not signs.any():
                break
        failed = np.flatnonzero(signs)
        hashes.append(label[failed].astype(np.uint64))
        owners.append(failed)
    return mix(np.concatenate(hashes)), np.concatenate(owners)


def _digests(elements: np.ndarray, bounds: np.ndarray, salt: int = 1) -> np.ndarray:
    """A number for each set: the same for equal sets."""
    total = np.zeros(len(elements) + 1, np.uint64)
    np.cumsum(mix(elements + np.uint64(salt)), out=total[1:])
    return (total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)


def _pack_pairs(keys: np.ndarray, places: np.ndarray, sets: np.ndarray) -> bytes:
    """Pairs of a signature and a place in `sets`, ordered by place, in 5 bytes each and 12 per set.

    Within a bucket 40 bits tell signatures apart; two that coincide cost a comparison, not a link.
    """
    starts = np.flatnonzero(np.diff(places, prepend=-1))
    counts = np.diff(np.append(starts, len(places)))
    head = np.array([len(keys), len(starts)], np.int64)
    parts = [head, sets[places[starts]], counts.astype(np.uint32), keys.astype(np.uint32), (keys >> np.uint64(32)).astype(np.uint8)]
    return b"".join(p.tobytes() for p in parts)


def _unpack_pairs(payload: memoryview) -> tuple[np.ndarray, np.ndarray]:
    """The signatures and the sets they belong to."""
    n, used = np.frombuffer(payload, np.int64, 2).tolist()
    at = 16 + 12 * used
    sets, counts = np.frombuffer(payload, np.int64, used, 16), np.frombuffer(payload, np.uint32, used, 16 + 8 * used)
    low, high = np.frombuffer(payload, np.uint32, n, at), np.frombuffer(payload, np.uint8, n, at + 4 * n)
    return low | (high.astype(np.uint64) << np.uint64(32)), np.repeat(sets, counts)


def _cells(elements: np.ndarray) -> np.ndarray:
    """The cell in which each shingle is counted: its first CELL_BITS bits."""
    return (elements >> np.uint64(64 - CELL_BITS)).astype(np.uint32)


def _pack_cells(cells: np.ndarray) -> bytes:
    """Sorted cells as their differences, all lowest bytes first: the others are mostly zero, which compresses well."""
    return np.diff(cells, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack_cells(payload) -> np.ndarray:
    return np.cumsum(np.frombuffer(payload, np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel(), dtype=np.int64)


def measure_sets(rows: DataFrame, words_each: int) -> tuple[DataFrame, DataFrame]:
    """Size and digests of each text's shingle set beside the other columns, and blocks that count the shingles of all texts."""
    kept = [c for c in rows.columns if c != "text"]
    columns = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept)
    own = ["n_shingles", "digest_a", "digest_b"]
    counted = ["bucket", "kind", "payload"]

    def measure(batches):
        held, size, schema = [], 0, None

        def flush():
            cells = np.sort(np.concatenate(held))
            held.clear()
            cuts = np.searchsorted(cells, np.arange(_CELL_RANGES + 1) * _CELL_WIDTH)
            parts = [(i, 0, _pack_cells(cells[cuts[i] : cuts[i + 1]])) for i in range(_CELL_RANGES) if cuts[i] < cuts[i + 1]]
            block = blocks.packed(parts)
            return pa.RecordBatch.from_arrays([*(pa.nulls(len(block), f.type) for f in schema), *block.columns], names=[*schema.names, *counted])

        for batch in batches:
            elements, bounds = _all_sets(batch.column("text"), words_each)
            numbers = [np.diff(bounds), *(_digests(elements, bounds, salt) for salt in (1, 2))]
            found = [*(batch.column(c) for c in kept), *(pa.array(n, pa.int64()) for n in numbers)]
            none = [pa.nulls(len(batch), kind) for kind in (pa.int32(), pa.int32(), pa.binary())]
            out = pa.RecordBatch.from_arrays([*found, *none], names=[*kept, *own, *counted])
            schema = pa.schema(list(out.schema)[: len(found)])
            yield out
            held.append(_cells(elements))
            size += len(elements)
            if size > _CELLS_AT_ONCE:
                yield flush()
                size = 0
        if size:
            yield flush()

    measured = ", ".join([columns, *(f"{c} long" for c in own), blocks.SCHEMA])
    both = stored(rows.mapInArrow(measure, measured), "set-sizes")
    return both.where("bucket is null").select(*kept, *own), both.where("bucket is not null").select(*counted)


def common_shingles(counted: DataFrame, texts: int) -> np.ndarray:
    """One bit per cell: whether so many of all `texts` texts hold shingles of the cell that they count as common.

    They only guide the search for candidates: a rare shingle that shares its cell with common ones costs no link.
    """
    least = max(COMMON, texts * COMMON // 10_000)

    def count(bucket, payloads):
        total = np.zeros(_CELL_WIDTH, np.int64)
        for _, payload in payloads:
            total += np.bincount(_unpack_cells(payload) - bucket * _CELL_WIDTH, minlength=_CELL_WIDTH)
        yield blocks.packed([(bucket, 0, np.packbits(total >= least).tobytes())])

    bits = np.zeros((_CELL_RANGES, _CELL_WIDTH // 8), np.uint8)
    for bucket, _, payload in blocks.gather(counted, _CELL_RANGES, count, blocks.SCHEMA).collect():
        bits[bucket] = np.frombuffer(payload, np.uint8)
    return bits.ravel()


def is_common(elements: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Whether each shingle is among those of `common_shingles`."""
    cells = _cells(elements)
    return (common[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1 == 1


def _shared_signatures(documents: DataFrame, words_each: int, percent: int, buckets: int, common: np.ndarray) -> DataFrame:
    """Links (set, hub) from the digest of each set to the first set that shares a signature with it."""
    classes = size_classes(percent)
    frequent = share(documents.sparkSession, common)

    def sign(batches):
        waiting: list = []
        sets: list = []
        held = count = 0

        def flush():
            keys, places = (np.concatenate(x) for x in zip(*waiting))
            numbers = np.concatenate(sets)
            order = np.argsort(places, kind="stable")
            keys, places = keys[order], places[order]
            bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
            order = np.argsort(bucket.astype(np.uint16) if buckets < 1 << 16 else bucket, kind="stable")
            keys, places = keys[order], places[order]
            cuts = np.append(0, np.cumsum(np.bincount(bucket.astype(np.int64), minlength=buckets))).tolist()
            parts = [(i, 0, _pack_pairs(keys[a:b], places[a:b], numbers)) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
            waiting.clear()
            sets.clear()
            return blocks.packed(parts)

        for batch in batches:
            elements, bounds = _all_sets(batch.column(0), words_each)
            numbers = _digests(elements, bounds)
            first = np.zeros(len(numbers), bool)
            first[np.unique(numbers, return_index=True)[1]] = True
            if not first.all():
                sizes = np.diff(bounds)
                elements, bounds = elements[np.repeat(first, sizes)], np.append(0, np.cumsum(sizes[first]))
            keys, owners = signatures(elements, bounds, percent, classes, frequent())
            waiting.append((keys, owners + count))
            sets.append(numbers[first])
            held += len(keys)
            count += len(sets[-1])
            if held > 400_000:
                yield flush()
                held = count = 0
        if held:
            yield flush()

    def match(_, payloads):
        keys, ids = (np.concatenate(x) for x in zip(*(_unpack_pairs(p) for _, p in payloads)))
        order = np.argsort(keys)
        keys, ids = keys[order], ids[order]
        starts = np.flatnonzero(np.diff(keys, prepend=keys[0] + np.uint64(1)))
        hubs = np.repeat(np.minimum.reduceat(ids, starts), np.diff(np.append(starts, len(keys))))
        linked = ids != hubs
        pairs = np.unique(np.stack([ids[linked], hubs[linked]], axis=1), axis=0)
        parts = blocks.split(mix(pairs[:, 0].copy().view(np.uint64)), buckets, pairs)
        yield blocks.packed([(i, 0, own.tobytes()) for i, _, own in parts])

    def distinct(_, payloads):
        pairs = np.unique(np.concatenate([np.frombuffer(p, np.int64).reshape(-1, 2) for _, p in payloads]), axis=0)
        for i in range(0, len(pairs), 10_000):
            part = pairs[i : i + 10_000].T
            yield pa.RecordBatch.from_arrays([pa.array(part[0]), pa.array(part[1])], names=["set", "hub"])

    found = blocks.gather(documents.select("text").mapInArrow(sign, blocks.SCHEMA), buckets, match, blocks.SCHEMA)
    return blocks.gather(found, buckets, distinct, "set long, hub long")


def join_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (a, b) between the indexes of sets that connect exactly what the join links.

    Every link is found; one that would only repeat a connection isn't returned. Similar sets should be neighbours.
    """
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    if count < 2 or not sizes.sum():
        return []
    _, token, frequency = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(frequency), int)
    rank[np.argsort(frequency, kind="stable")] = np.arange(len(frequency))  # rarest first
    owner = np.repeat(np.arange(count), sizes)
    order = np.lexsort((rank[token], owner))
    token, ends = rank[token][order], np.cumsum(sizes)
    place = np.arange(len(token)) - np.repeat(ends - sizes, sizes)
    ordered = [token[e - s : e] for e, s in zip(ends, sizes)]
    by_token = np.lexsort((place, token))
    holders, places = owner[by_token], place[by_token]
    lists = np.searchsorted(token[by_token], np.arange(len(frequency) + 1))

    def holding(tokens: np.ndarray) -> np.ndarray:
        """How many of the tokens each set holds."""
        parts = [holders[lists[t] : lists[t + 1]] for t in tokens]
        return np.bincount(np.concatenate(parts), minlength=count) if parts else np.zeros(count, int)

    parent = list(range(count))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links: list = []
    answered = None  # a set and its overlap with every set
    for x, own in enumerate(ordered):
        if not len(own):
            continue
        overlaps = None
        if answered is not None:
            gone = np.setdiff1d(answered[0], own, assume_unique=True)
            if 3 * len(gone) < len(own) and 3 * (len(own) - len(answered[0]) + len(gone)) < len(own):
                overlaps = answered[1] + holding(np.setdiff1d(own, answered[0], assume_unique=True)) - holding(gone)
        if overlaps is None:
            last = len(own) * (100 - percent) // percent  # no partner shares its first common element beyond this place
            near = False
            for t in own[: last + 1]:
                a, b = lists[t], lists[t + 1]
                if b - a > 1 and np.searchsorted(places[a:b], last, side="right") > 1:
                    near = True
                    break
            if not near:
                continue
            overlaps = holding(own)
            answered = own, overlaps
        for y in np.flatnonzero(100 * overlaps >= percent * (sizes + len(own) - overlaps)).tolist():
            if root(x) != root(y):
                parent[root(x)] = root(y)
                links.append((x, y))
    return links


def link_documents(
    documents: DataFrame,
    words_each: int = 5,
    percent: int = 80,
    task_weight: int = TASK_WEIGHT,
    extend: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Size of each document's shingle set and the group it is linked to.

    Words stand between white space, A-Z as a-z; a set holds the distinct
    `words_each`-word shingles of the whole text, a shorter text is one shingle.
    Two documents link when 100 * intersection >= percent * union, for a percent from 50 to 100.
    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable over links.
    Null texts and texts without words have size 0 and are groups of their own.
    Repeated rows give repeated rows. A row without a doc_id connects nothing: it belongs
    to the group of the documents with the same set, or to none (null).

    `extend` may add columns to `documents` that come back with each row; texts are
    read once for them and for the sizes.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    rows = extend(documents.withColumn("doc_id", F.col("doc_id").cast("long"))) if extend else texts
    more = [c for c in rows.columns if c not in ("doc_id", "text")]
    sizes, counted = measure_sets(rows.select("doc_id", "text", *more), words_each)
    texts = texts.where("doc_id is not null")
    # Equal sets are one set from here on, under the smallest doc_id that has it.
    same = ["n_shingles", "digest_a", "digest_b"]
    first = stored(sizes.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("first")), "sets")
    total = sizes.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(
        int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(total * 2.2 * (100 - percent) / percent * 16 / BUCKET_BYTES),
    )
    common = common_shingles(counted, sizes.count())
    alike = components(_shared_signatures(texts, words_each, percent, buckets, common))
    weight = (F.col("n_shingles") + SET_WEIGHT).alias("weight")
    groups = alike.join(first, F.col("id") == F.col("digest_a")).select(F.col("first").alias("id"), "component", weight)
    links = _join_groups(texts, stored(groups, "candidates"), words_each, percent, task_weight)
    joined = components(links)
    named = first.join(joined, F.col("first") == F.col("id"), "left").select(
        *same, F.coalesce("component", "first").alias("component_id")
    )
    component = F.coalesce("component_id", "doc_id").alias("component_id")
    return sizes.join(named, same, "left").select("doc_id", "n_shingles", component, *more)


def _refine(texts: DataFrame, heavy: DataFrame, words_each: int, percent: int) -> DataFrame:
    """Smaller groups (id, component) for sets whose groups are too heavy for one task; sets that link with none have no row.

    With the shingles of all sets ordered from the rarest on, two sets that link share one of the first
    (100 - percent) % of both. Long texts that merely quote the same passage don't: what they share is common, and
    stands at the end.
    """
    takes_part = blocks.id_filter(heavy)

    def shingles(batches):
        for batch in batches:
            batch = batch.filter(pa.array(takes_part(np.array(batch.column(0)))))
            sets = _sets(batch.column(1), words_each)
            sizes = np.array([len(s) for s in sets], np.int64)
            columns = [np.repeat(np.array(batch.column(0)), sizes), np.repeat(sizes, sizes), np.concatenate([_NONE, *sets]).view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["id", "size", "shingle"])

    held = texts.mapInArrow(shingles, "id long, size long, shingle long")
    shared = held.groupBy(F.col("shingle").alias("_shared")).agg(F.count("*").alias("n")).where("n > 1")
    found = held.join(shared, F.col("shingle") == F.col("_shared"))
    own = Window.partitionBy("id")
    place = F.col("size") - F.count("*").over(own) + F.row_number().over(own.orderBy("n", "shingle"))
    first = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    leading = stored(found.select("id", "shingle", (place <= first).alias("leads")).where("leads").drop("leads"), "leading-shingles")
    hubs = leading.groupBy(F.col("shingle").alias("_led")).agg(F.min("id").alias("hub"))
    return components(leading.join(hubs, F.col("shingle") == F.col("_led")).select("id", "hub"))


def _pack_elements(elements: np.ndarray) -> bytes:
    """The first 48 bits of each shingle, which tell those of two texts apart: for 1,000 each, all but once in 280 million pairs."""
    return elements.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _unpack_elements(payload) -> np.ndarray:
    whole = np.zeros((len(payload) // 6, 8), np.uint8)
    whole[:, 2:] = np.frombuffer(payload, np.uint8).reshape(-1, 6)
    return whole.view("<u8").ravel()


def _join_groups(texts: DataFrame, groups: DataFrame, words_each: int, percent: int, task_weight: int) -> DataFrame:
    """Exact links within groups of candidates.

    Small groups share tasks. A group heavier than `task_weight` is refined; where it still is, it is cut into parts, and every two
    parts meet in a task.
    """
    weights = groups.groupBy(F.col("component").alias("_heavy")).agg(F.sum("weight").alias("_sum")).where(F.col("_sum") > task_weight)
    heavy = stored(groups.join(weights, F.col("component") == F.col("_heavy"), "left_semi"), "heavy-groups")
    if not heavy.isEmpty():
        finer = _refine(texts, heavy.select("id"), words_each, percent).join(heavy.select("id", "weight"), "id")
        groups = groups.join(weights, F.col("component") == F.col("_heavy"), "left_anti").unionByName(finer)
        groups = stored(groups, "candidates")
    large = groups.groupBy(F.col("component").alias("_large")).agg(F.ceil(F.sum("weight") / task_weight).alias("_parts")).where("_parts > 1")
    shares = (groups.agg(F.sum("weight")).first()[0] or 0) // (task_weight // 3) + 1
    part = F.pmod(F.xxhash64("id", F.lit("part")), F.col("_parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))
    alone = groups.join(large, F.col("component") == F.col("_large"), "left_anti").select(
        "id", "component", F.pmod(F.xxhash64("component"), F.lit(shares)).alias("a"), F.lit(-1).cast("long").alias("b")
    )
    split = (
        groups.join(large, F.col("component") == F.col("_large"))
        .select("id", "component", part.alias("_own"), other.alias("_other"))
        .select(
            "id",
            "component",
            F.concat_ws("-", "component", F.least("_own", "_other")).alias("a"),
            F.greatest("_own", "_other").alias("b"),
        )
    )
    tasks = alone.withColumn("a", F.col("a").cast("string")).unionByName(split)

    may_take_part = blocks.id_filter(groups)

    def read_sets(batches):
        for batch in batches:
            batch = batch.filter(pa.array(may_take_part(np.array(batch.column(0)))))
            own = pa.array([_pack_elements(s) for s in _sets(batch.column(1), words_each)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), own], names=["doc_id", "elements"])

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by([("component", "ascending"), ("doc_id", "ascending")])
        ids = table.column("doc_id").to_pylist()
        links = join_sets([_unpack_elements(s.as_buffer()) for s in table.column("elements")], percent)
        return pa.table({"a": pa.array([ids[a] for a, _ in links], pa.int64()), "b": pa.array([ids[b] for _, b in links], pa.int64())})

    sets = texts.mapInArrow(read_sets, "doc_id long, elements binary")
    held = sets.join(tasks.withColumnRenamed("id", "doc_id"), "doc_id")
    return held.groupBy("a", "b").applyInArrow(join, "a long, b long")
