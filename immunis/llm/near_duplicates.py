"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles; a document's sketch is its k smallest
values. Inverted lists of the very smallest values bring documents with much in
common together. Within a list, the union of two sketches estimates their
similarity, and pairs near or above the threshold are confirmed on the full sets.
A set no larger than a sketch is its own sketch. There the estimate settles the link,
unless the threshold is so near that a few values mistaken for equal would decide.

Equal sets are folded into one class first, which goes by the least of its documents: by
id, then by a hash of the text, as an id may come with several texts. A document enters the lists only if enough
of its smallest values occur elsewhere at all, which keeps out those that merely share
a common passage. Long lists are dealt out as pairs of blocks, so no task holds more than
two blocks of a list. Each pair is judged in one list only, and from each list come only
the links that join its documents together, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immunis.llm.words import FOLDED, Texts, mix, slices
from immunis.operators.components import connected_components
from immunis.plans.session import require_checkpoint_dir

#: Values kept of each set, and how many of them lead to inverted lists. Two sets of
#: similarity s share none of the latter with a chance of about (1 - s) ** LISTED.
SKETCH, LISTED = 512, 8
#: Of a document's so many smallest values, this many must occur elsewhere. Of sets that are
#: three quarters alike, fewer than one in a million falls short.
COUNTED, SHARED = 16, 3
#: Documents of one list that are compared with one another at a time.
BLOCK = 512
#: Standard errors by which an estimate may miss the threshold and still be confirmed.
SLACK = 4.0
#: Sketches hold half of each hash, so different values may look equal. A link is settled without the full sets
#: only if it would still hold with this many fewer common values; more are as unlikely as two equal whole hashes.
FALSELY_COMMON = 3
#: A document by its id and the hash of its text.
_NODE = "struct<doc_id: long, mark: long>"


def shingle_sets(column: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``length`` words.

    A text with fewer words has one run, all of it; one without words has none.
    """
    for begin, count in slices(column, 4 << 20):
        words = Texts.of(column.slice(begin, count)).words(FOLDED)
        hashes, starts = words.windows(length)
        cuts = np.searchsorted(starts, words.offsets)
        for row in range(count):
            if 0 < words.counts[row] < length:
                yield words.windows_at(words.offsets[row : row + 1], int(words.counts[row]))
            else:
                yield np.unique(hashes[cuts[row] : cuts[row + 1]])


def _sketches(documents: DataFrame, length: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for found in shingle_sets(batch["text"], length):
                digest = [int(mix(found ^ np.uint64(salt)).sum(dtype=np.uint64).astype(np.int64)) for salt in (0, 1)]
                # The upper halves keep the order, and tell values apart well enough for an estimate.
                small = (found[:SKETCH] >> np.uint64(32)).astype(np.uint32).tobytes()
                rows.append((len(found), *digest, small, found[:COUNTED].astype(np.int64)))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()))
            arrays = [batch["doc_id"], batch["mark"], *(pa.array(x, kind) for x, kind in zip(columns, types, strict=True))]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "mark", "size", "left", "right", "sketch", "counted"])

    schema = "doc_id long, mark long, size long, left long, right long, sketch binary, counted array<long>"
    known = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("mark"), "text")
    return known.mapInArrow(sketch, schema)


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The runs of equal ``key`` in a sorted stream, whole even where batches cut them."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy()
        if pending and pending[0][key][0].as_py() != keys[0]:
            yield pa.Table.from_batches(pending)
            pending = []
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for begin, end in zip(cuts[:-2], cuts[1:-1], strict=True):
            yield pa.Table.from_batches([*pending, batch.slice(begin, end - begin)])
            pending = []
        pending.append(batch.slice(cuts[-2]))
    if pending:
        yield pa.Table.from_batches(pending)


def _estimates(sketches: list[np.ndarray], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Similarity of all pairs as their united sketches tell it, its standard error at most, and what it is at the least
    if some values only look equal."""
    count = len(sketches)
    values, at = np.unique(np.concatenate(sketches), return_inverse=True)
    owners = np.repeat(np.arange(count), [len(x) for x in sketches])
    shared = np.bincount(at, minlength=len(values)) > 1
    column = np.cumsum(shared) - 1
    common = np.zeros((count, count), dtype=np.float32)
    keep = shared[at]
    owners, at = owners[keep], column[at[keep]]
    for begin in range(0, int(shared.sum()), 8192):
        inside = (at >= begin) & (at < begin + 8192)
        table = np.zeros((count, 8192), dtype=np.float32)
        table[owners[inside], at[inside] - begin] = 1
        common += table @ table.T
    whole = sizes <= SKETCH
    reach = np.array([np.iinfo(np.uint32).max if w else x[-1] for x, w in zip(sketches, whole, strict=True)])
    # Up to the lower of two reaches, both sketches hold every value of their sets.
    counts = np.stack([np.searchsorted(x, np.minimum(reach, x[-1]), side="right") for x in sketches])
    union = np.maximum(counts + counts.T - common, 1)
    alike = common / union
    fewer = np.maximum(common - FALSELY_COMMON, 0)
    certain = fewer / (union + common - fewer)
    # The sample is drawn without replacement from the united sets.
    share = np.minimum(union * (1 + alike) / (sizes[:, None] + sizes[None]), 1)
    error = np.where(whole[:, None] & whole[None], 0, 0.5 * np.sqrt((1 - share) / union) + 0.5 / union)
    return alike, error, certain


def _links(group: pa.Table, least: float) -> Iterator[tuple[tuple[int, int], tuple[int, int], bool]]:
    """Pairs that may join documents of a list, and whether the sketches alone settle them."""
    ids, marks, sizes, blocks = (group[x].to_numpy() for x in ("doc_id", "mark", "size", "block"))
    listed = np.array([x + [x[-1]] * (LISTED - len(x)) for x in group["listed"].to_pylist()])
    alike, error, certain = _estimates([np.frombuffer(x, np.uint32) for x in group["sketch"].to_pylist()], sizes)
    first, second = np.nonzero(np.triu(alike >= least - SLACK * error - 1e-6, 1))
    # A pair is judged in the list of the least value that both have, and where its blocks meet.
    equal = listed[first][:, :, None] == listed[second][:, None]
    common = np.where(equal.any(axis=2), listed[first], np.iinfo(np.int64).max).min(axis=1)
    here = (common == group["value"][0].as_py()) & ((blocks[first] != blocks[second]) | (not group["apart"][0].as_py()))
    first, second = first[here], second[here]
    root = np.arange(len(ids))

    def find(at: int) -> int:
        while root[at] != at:
            root[at] = at = root[root[at]]
        return at

    value, doubt = alike[first, second], error[first, second]
    sure = certain[first, second] >= least + SLACK * doubt
    for at in np.lexsort((-value, ~sure)).tolist():  # likeliest links first
        a, b = find(first[at]), find(second[at])
        if a != b:
            if sure[at]:
                root[max(a, b)] = min(a, b)
            pair = sorted((int(ids[x]), int(marks[x])) for x in (first[at], second[at]))
            yield pair[0], pair[1], bool(sure[at] and doubt[at] == 0)


def _candidates(sketched: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """Possible links between the leaders of equal sets: (a, b, settled)."""
    values = classes.select("leader.*", F.posexplode("counted").alias("place", "value"))
    lists = values.groupBy("value").agg(F.count("doc_id").alias("n")).where("n > 1")
    entries = values.join(lists, "value")
    active = (
        entries.groupBy("doc_id", "mark")
        .agg(
            F.count("*").alias("shared"),
            F.collect_list(F.when(F.col("place") < LISTED, F.struct("value", "n"))).alias("lists"),
        )
        .join(sketched.select("doc_id", "mark", "size", "sketch"), ["doc_id", "mark"])
        # Sets of few values are held to the same share of them.
        .where(f"shared * {COUNTED} >= LEAST(size, {COUNTED}) * {SHARED}")
        .dropDuplicates(["doc_id", "mark"])
    )
    # A list of several blocks is met as every pair of its blocks.
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    meetings = F.transform(
        F.sequence(F.lit(0), blocks - 1),
        lambda x: F.struct(F.least(x, "block").alias("low"), F.greatest(x, "block").alias("high")),
    )
    dealt = (
        active.select("doc_id", "mark", "size", "sketch", F.transform("lists", lambda x: x["value"]).alias("listed"), F.inline("lists"))
        .withColumn("block", F.pmod(F.xxhash64("doc_id", "mark"), blocks).cast("int"))
        .select("*", F.inline(meetings))
        .select(
            "doc_id", "mark", "size", "sketch", "listed", "value", "block",
            (F.col("low") != F.col("high")).alias("apart"), F.xxhash64("value", "low", "high").alias("meeting"),
        )
        .repartition("meeting")
        .sortWithinPartitions("meeting")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[tuple[int, int], tuple[int, int], bool]] = []
        for group in sorted_groups(batches, "meeting"):
            if group.num_rows > 1:
                found += _links(group, least)
            if len(found) > 20_000:
                yield _pairs(found)
                found = []
        yield _pairs(found)

    return dealt.mapInArrow(compare, f"a {_NODE}, b {_NODE}, settled boolean").distinct()


def _pairs(rows: list[tuple[tuple[int, int], tuple[int, int], bool]]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[], [], []]
    node = pa.struct([("doc_id", pa.int64()), ("mark", pa.int64())])
    arrays = [pa.array(x, kind) for x, kind in zip(columns, (node, node, pa.bool_()), strict=True)]
    return pa.RecordBatch.from_arrays(arrays, ["a", "b", "settled"])


def _confirmed(pairs: DataFrame, documents: DataFrame, length: int, least: float) -> DataFrame:
    """Those pairs whose full shingle sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(shingle_sets(batch["text_a"], length), shingle_sets(batch["text_b"], length), strict=True):
                common = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(common > 0 and common >= least * (len(one) + len(other) - common) - 1e-9)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    asked = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    node = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("mark"))
    texts = (
        documents.select(node.alias("node"), "text")
        .join(asked, "node", "left_semi")
        .dropDuplicates(["node"])
        .checkpoint(eager=True)
    )
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(confirm, f"a {_NODE}, b {_NODE}")


def _grouped(documents: DataFrame, length: int, least: float) -> DataFrame:
    """What ``near_duplicates`` returns, with the hash of each row's text as ``mark``."""
    require_checkpoint_dir(documents.sparkSession)
    sketched = _sketches(documents, length).checkpoint(eager=True)
    classes = (
        sketched.where("size > 0").groupBy("size", "left", "right")
        .agg(F.min(F.struct("doc_id", "mark")).alias("leader"), F.first("counted").alias("counted"))
    )
    pairs = _candidates(sketched, classes, least).checkpoint(eager=True)
    links = (
        pairs.where("settled").select("a", "b")
        .unionByName(_confirmed(pairs.where("NOT settled"), documents, length, least))
        .checkpoint(eager=True)
    )
    members = links.select(F.inline(F.array(
        F.struct(F.col("a").alias("node"), F.col("a").alias("key")),
        F.struct(F.col("b").alias("node"), F.col("a").alias("key")),
    ))).distinct()
    joined = connected_components(members.select("node").distinct(), members)
    own = F.struct("doc_id", "mark")
    return (
        sketched.select("doc_id", "mark", "size", "left", "right")
        .join(classes.select("size", "left", "right", "leader"), ["size", "left", "right"], "left")
        .join(joined.toDF("leader", "component"), "leader", "left")
        .withColumn("first", F.coalesce("component", "leader", own))
        .select(
            "doc_id",
            "mark",
            F.col("size").alias("n_shingles"),
            F.col("first.doc_id").alias("component_id"),
            (F.col("first") == own).alias("kept"),
        )
    )


def near_duplicates(documents: DataFrame, *, length: int = 5, least: float = 0.75) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``least`` or more of their shingles.

    ``documents`` has ``doc_id`` and ``text``; other columns are not read. Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that links reach)
    and ``kept``, which holds for one document of each group.

    Null, empty and blank texts have no shingles and are linked with nothing. A text
    of fewer than ``length`` words is one shingle. Rows without an id are left out.
    Rows that repeat an id are judged each by its own text; rows that repeat both are
    one document.
    """
    return _grouped(documents, length, least).drop("mark")


def drop_near_duplicates(documents: DataFrame, *, length: int = 5, least: float = 0.75) -> DataFrame:
    """One document of each group of near duplicates, with all its columns; documents without an id stay."""
    extra = _grouped(documents, length, least).where("NOT kept").select(F.struct("doc_id", "mark").alias("extra"))
    own = F.struct(documents["doc_id"].cast("long").alias("doc_id"), F.xxhash64(documents["text"]).alias("mark"))
    return documents.join(extra, own == extra["extra"], "left_anti")
