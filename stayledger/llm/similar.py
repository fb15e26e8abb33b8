"""Exact similarity join of documents on their sets of word shingles.

Two sets with Jaccard similarity t or more differ in at most
H = (1 - t) / (1 + t) * (sum of their sizes) shingles. Sizes are cut into
bands so wide that similar sets lie in the same band or in neighbouring ones.
Each band cuts the universe of shingles into H + 1 + E segments by hash; of
those, a similar pair must agree in 1 + E at least. Every set therefore
leaves out its E costliest segments, those that most documents of a sample
have, and still shares one with each partner: cost depends on a segment's
content only, so of the segments that a pair shares, the cheapest is left out
by neither.
Small sets, which differ in one shingle at most, are indexed whole together
with all their one-deletion neighbours.

Sets that meet in a segment are compared with the smallest document there.
Documents that such a star doesn't settle are cut into finer segments, whose
cost is counted among these documents only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayledger.llm.bpe import free_encoder
from stayledger.llm.shared import copied_if_small, sample_by_key, written
from stayledger.llm.vectors import smallest_reached
from stayledger.llm.words import mixed, run_hashes, sorted_set, word_hashes
from stayledger.operators.components import component_labels

# Segments more than the pigeonhole needs, as a share of them, and at least one.
SPARE = 0.5
# The same for documents that a first comparison left open.
SPARE_FINE = 1.0
# Documents of a family that are compared at once, and shingles of theirs.
BLOCK, COLUMNS = 512, 8192
# Shingles that are cut into segments at once.
GROUP_SHINGLES = 200_000
# Shingles of all documents for each part that their index is dealt into.
PART_SHINGLES = 500_000
# Documents whose segments are counted, and how many of them share a common one at least.
SAMPLE_DOCS, SHARED = 20_000, 5


def shingle_sets(texts: Iterable[str | None], n: int) -> Iterator[np.ndarray]:
    """For each text the set of runs of ``n`` words of it, lower-cased, as
    sorted hashes; a shorter text is one run, an empty one has none."""
    for words in word_hashes(texts, lower=True):
        yield sorted_set(run_hashes(words, min(n, len(words)))) if len(words) else words


def _strings(column: pa.Array) -> Iterator[str | None]:
    return (x.as_py() for x in column)


class Bands:
    """Size bands for a similarity of ``percent`` hundredths."""

    def __init__(self, percent: int, largest: int, spare: float = SPARE):
        low = [1]
        while low[-1] <= largest:
            low.append(low[-1] * 100 // percent + 1)
        self.low = np.array(low)
        high = self.low[1:] - 1
        # Most shingles in which two sets of this or the lower band differ.
        self.apart = (2 * high * (100 - percent)) // (100 + percent)
        self.spare = np.where(self.apart > 1, np.maximum(1, (self.apart * spare).astype(int)), 0)
        self.segments = np.where(self.apart > 1, self.apart + 1 + self.spare, 1)

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.low, sizes, side="right") - 1


def _signatures(sets: list[np.ndarray], band: np.ndarray, bands: Bands, common: Common | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(index into ``sets``, signature) of what each set is indexed under in
    the scheme of ``band``, one band for each set. Without ``common``, no
    segment is left out."""
    sizes = np.array([len(s) for s in sets])
    flat = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    scheme = mixed(band.astype(np.uint64) + np.uint64(1))
    spread = mixed(flat ^ scheme[owner])
    segments = bands.segments[band]
    first = np.cumsum(segments) - segments
    slot = first[owner] + (spread % segments[owner].astype(np.uint64)).astype(np.int64)
    total = int(segments.sum())
    value = mixed(spread)
    # Sums of 32-bit halves stay exact in doubles.
    high, low = (np.bincount(slot, half.astype(np.float64), total).astype(np.uint64) for half in (value >> np.uint64(32), value & np.uint64(0xFFFFFFFF)))
    count = np.bincount(slot, minlength=total)
    of = np.repeat(np.arange(len(sets)), segments)
    place = (np.arange(total) - first[of]).astype(np.uint64)
    base = mixed(scheme[of] + place)

    def signed(h, lo, at):
        return mixed(mixed(h ^ base[at]) + lo)

    every = np.arange(total)
    signature = signed(high, low, every)
    kept = every
    if common is not None:
        order = np.lexsort((signature, count, -common.of(signature), of))
        rank = np.arange(total) - first[of]
        kept = order[rank >= bands.spare[band][of]]
    # A lone segment that may differ by one shingle: the set without each of its shingles.
    loose = np.flatnonzero((bands.apart[band] == 1)[owner])
    at = slot[loose]
    fewer = signed(high[at] - (value[loose] >> np.uint64(32)), low[at] - (value[loose] & np.uint64(0xFFFFFFFF)), at)
    return np.concatenate([of[kept], owner[loose]]), np.concatenate([signature[kept], fewer])


@dataclass(frozen=True)
class Common:
    """Segments that several documents of a sample have, and how many do."""

    signatures: np.ndarray
    documents: np.ndarray

    def of(self, signatures: np.ndarray) -> np.ndarray:
        if not len(self.signatures):
            return np.zeros(len(signatures), np.int64)
        at = np.minimum(np.searchsorted(self.signatures, signatures), len(self.signatures) - 1)
        return np.where(self.signatures[at] == signatures, self.documents[at], 0)


def _groups(ids: Iterable, sets: Iterable[np.ndarray]) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Documents with shingles in groups of about ``GROUP_SHINGLES``; of
    neighbours with equal sets, which their digests link, only the first."""
    group: tuple[list, list[np.ndarray]] = ([], [])
    size, seen = 0, set()
    for doc_id, found in zip(ids, sets, strict=True):
        digest = found.tobytes() if len(found) < 4 else (len(found), int(mixed(found).sum()), int(found[0]))
        if not len(found) or digest in seen:
            continue
        seen.add(digest)
        group[0].append(doc_id)
        group[1].append(found)
        size += len(found)
        if size > GROUP_SHINGLES:
            yield group
            group, size = ([], []), 0
    if group[0]:
        yield group


def _both_schemes(sets: list[np.ndarray], bands: Bands, common: Common | None) -> tuple[np.ndarray, np.ndarray]:
    """The signatures of each set in the scheme of its own band and in that of the next."""
    band = bands.of(np.array([len(s) for s in sets]))
    own, one = _signatures(sets, band, bands, common)
    above, two = _signatures(sets, np.minimum(band + 1, len(bands.apart) - 1), bands, common)
    return np.concatenate([own, above]), np.concatenate([one, two])


def _common_segments(docs: DataFrame, read: Callable, percent: int, largest: int, spare: float) -> Common:
    """What ``SAMPLE_DOCS`` documents have in common. Segments cost more the
    more documents share them; the sample only orders them by cost, so it
    changes how much is compared, never what is found."""
    def count(batches):
        bands = Bands(percent, largest * 2, spare)
        for batch in batches:
            for _, sets in _groups(range(batch.num_rows), read(batch.column(0))):
                found, times = np.unique(_both_schemes(sets, bands, None)[1], return_counts=True)
                yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(times)], names=["signature", "n"])

    rows = (sample_by_key(docs, "doc_id", SAMPLE_DOCS).select("content").mapInArrow(count, "signature long, n long")
            .groupBy("signature").agg(F.sum("n").alias("n")).where(F.col("n") >= SHARED).collect())
    found = np.array([(r.signature, r.n) for r in rows], np.int64).reshape(-1, 2)
    signatures = found[:, 0].view(np.uint64) if len(found) else np.zeros(0, np.uint64)
    order = np.argsort(signatures)
    return Common(np.ascontiguousarray(signatures[order]), found[order, 1])


def _index_rows(docs: DataFrame, read: Callable, percent: int, largest: int, spare: float, shingles: int) -> DataFrame:
    """(part, docs, signatures): what all sets are indexed under, in arrays
    dealt by signature so that few and large rows are shuffled. ``docs`` holds
    (doc_id, name, content): ``read`` makes sets of a column of contents, and
    the arrays hold names. The number of parts grows with that of all
    ``shingles``, so a part stays small."""
    parts = 1 + shingles // PART_SHINGLES
    common = _common_segments(docs, read, percent, largest, spare)
    schema = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("docs", T.BinaryType()), T.StructField("signatures", T.BinaryType())])

    shared = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches):
        bands = Bands(percent, largest * 2, spare)
        for batch in batches:
            for ids, sets in _groups(batch.column(0).to_pylist(), read(batch.column(1))):
                of, signature = _both_schemes(sets, bands, shared.value)
                part = (signature % np.uint64(parts)).astype(np.int64)
                order = np.lexsort((of, part))
                of, signature, part = np.array(ids, np.int64)[of[order]], signature[order], part[order]
                here = np.unique(part)
                ends = [*np.searchsorted(part, here), len(part)]
                cut = [[x[i:j].tobytes() for i, j in zip(ends, ends[1:], strict=False)] for x in (of, signature)]
                yield pa.record_batch([pa.array(here, pa.int32()), *(pa.array(c, pa.binary()) for c in cut)], names=schema.names)

    return docs.select("name", "content").mapInArrow(run, schema)


def _meetings(index: DataFrame) -> DataFrame:
    """(signature, first, doc_id) for every document but the smallest one,
    ``first``, under each signature that several share."""
    schema = "signature long, first long, doc_id long"

    def meet(group: pa.Table) -> pa.Table:
        signature, doc = (np.frombuffer(b"".join(group.column(c).to_pylist()), d) for c, d in (("signatures", np.int64), ("docs", np.int64)))
        order = np.lexsort((doc, signature))
        signature, doc = signature[order], doc[order]
        new = np.r_[True, signature[1:] != signature[:-1]]
        again = np.r_[False, (signature[1:] == signature[:-1]) & (doc[1:] == doc[:-1])]
        first = doc[np.maximum.accumulate(np.where(new, np.arange(len(doc)), 0))]
        kept = ~new & ~again & (first != doc)
        return pa.table({"signature": signature[kept], "first": first[kept], "doc_id": doc[kept]})

    return index.groupBy("part").applyInArrow(meet, schema)


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b, shared, total): exact sizes of intersection and union."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))

    def run(batches):
        for batch in batches:
            shared, total = [], []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                shared.append(int((both[1:] == both[:-1]).sum()))
                total.append(len(both) - shared[-1])
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(shared, pa.int64()), pa.array(total, pa.int64())], names=["a", "b", "shared", "total"])

    return pairs.join(left, "a").join(right, "b").select("a", "b", "of_a", "of_b").mapInArrow(run, "a long, b long, shared long, total long")


def link_documents(docs: DataFrame, n: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, n_shingles, component_id) for every row of ``docs``.

    Documents link when 100 * shared shingles >= ``percent`` * all shingles of
    the two. Those without words link with nothing. ``component_id`` is the
    smallest key that links reach. Rows that repeat a key get a row each.
    """
    docs = docs.select(docs[key].alias("doc_id"), docs[text].alias("text"))

    def measure(batches):
        free_encoder()
        for batch in batches:
            sizes, digests = [], []
            for found in shingle_sets(_strings(batch.column(1)), n):
                sizes.append(len(found))
                digests.append(found.tobytes() if len(found) < 3 else mixed(found).sum().tobytes() + mixed(found ^ np.uint64(7)).sum().tobytes())
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary())], names=["doc_id", "n_shingles", "digest"])

    sizes = written(docs.mapInArrow(measure, "doc_id long, n_shingles long, digest binary"), "shingle-counts")
    largest, shingles = (x or 1 for x in sizes.agg(F.max("n_shingles"), F.sum("n_shingles")).first())
    index = _index_rows(docs.select("doc_id", F.col("doc_id").alias("name"), F.col("text").alias("content")),
                        lambda texts: shingle_sets(_strings(texts), n), percent, largest, SPARE, shingles)
    meetings = written(_meetings(index), "meetings")

    star = meetings.select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct()
    star = written(star, "star-pairs")
    wanted = written(star.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared-documents")

    def measure_sets(batches):
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array([s.tobytes() for s in shingle_sets(_strings(batch.column(1)), n)], pa.binary())], names=["doc_id", "shingles"])

    texts = docs.join(copied_if_small(wanted, 16), "doc_id").select("doc_id", "text")
    # Keys are few bytes, texts many: only where a key repeats are the texts shuffled.
    if sizes.groupBy("doc_id").count().where("count > 1").limit(1).count():
        texts = texts.dropDuplicates(["doc_id"])
    sets = written(texts.mapInArrow(measure_sets, "doc_id long, shingles binary"), "shingle-sets")
    near = F.col("shared") * 100 >= F.col("total") * percent
    compared = written(_compared(star, sets), "star-similarities")

    equal = sizes.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    copies = (sizes.join(equal.where("first < last"), "digest").where("doc_id <> first").select(F.col("first").alias("a"), F.col("doc_id").alias("b")))
    links = written(compared.where(near).select("a", "b").union(copies), "links")
    families = _families(_unsettled(meetings, compared, written(_near_labels(links), "near-labels"), percent), sets, percent, largest, shingles)
    more = written(_links_within(families, sets, percent), "family-links")
    labels = written(_components(links.union(more)), "components")
    component = F.coalesce("label", "doc_id")
    return sizes.join(labels, "doc_id", "left").select(F.col("doc_id").alias(key), "n_shingles", component.alias("component_id"))


def _components(links: DataFrame) -> DataFrame:
    """(doc_id, label) of all linked documents. A star is one link."""
    ends = links.select(F.col("b").alias("doc_id"), "a").union(links.select(F.col("a").alias("doc_id"), "a"))
    return component_labels(ends, "doc_id", "a")


def _near_labels(links: DataFrame) -> DataFrame:
    """(doc_id, label): the smallest document within two links (a < b) down
    from each. Documents with one label are in one component; the reverse may
    fail, which only leaves more of them to compare."""
    low = links.groupBy(F.col("b").alias("doc_id")).agg(F.min("a").alias("label"))
    below = low.select(F.col("doc_id").alias("label"), F.col("label").alias("lowest"))
    return low.join(below, "label", "left").select("doc_id", F.coalesce("lowest", "label").alias("label"))


def _unsettled(meetings: DataFrame, compared: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """(doc_id, label) of the documents that may still link with one of
    another label: they met one under a signature, neither of the two the
    first there. Distances to the first document bound theirs:
    |d(a) - d(b)| <= d(a, b)."""
    far = 1 - percent / 100 + 1e-9
    distance = compared.select(F.col("a").alias("first"), F.col("b").alias("doc_id"), (1 - F.col("shared") / F.col("total")).alias("d"))
    label = labels.select("doc_id", "label")
    first_label = label.select(F.col("doc_id").alias("first"), F.col("label").alias("first_label"))
    known = (distance.join(label, "doc_id", "left").join(first_label, "first", "left").withColumn("label", F.coalesce("label", "doc_id"))
             .withColumn("outside", F.col("label") != F.coalesce("first_label", "first")))
    met = meetings.join(known, ["first", "doc_id"])
    # Those linked with the first matter only where someone outside is near enough to them.
    outside = met.where("outside").groupBy("signature").agg(F.min("d").alias("nearest"))
    alive = written(met.join(outside, "signature").where(F.col("outside") | (F.col("d") >= F.col("nearest") - far))
                    .select("signature", "doc_id", "label"), "unsettled")
    several = alive.groupBy("signature").agg(F.min("label").alias("one"), F.max("label").alias("two")).where("one <> two").select("signature")
    return alive.join(several, "signature").select("doc_id", "label").distinct()


def _families(unsettled: DataFrame, sets: DataFrame, percent: int, largest: int, shingles: int) -> DataFrame:
    """(doc_id, family): ``unsettled`` documents of different components that
    still share a segment, directly or through others, when segments are finer
    and each document leaves out those that most of these documents have."""
    read = lambda column: (np.frombuffer(v.as_buffer(), np.uint64) for v in column)
    named = sets.join(copied_if_small(written(unsettled, "unsettled-documents"), 16), "doc_id").select("doc_id", F.array("doc_id", "label").alias("name"), F.col("shingles").alias("content"))

    def tie(group: pa.Table) -> pa.Table:
        signature, name = (np.frombuffer(b"".join(group.column(c).to_pylist()), np.int64) for c in ("signatures", "docs"))
        order = np.argsort(signature)
        signature, name = signature[order], name.reshape(-1, 2)[order]
        starts = np.flatnonzero(np.r_[True, signature[1:] != signature[:-1]])
        several = np.minimum.reduceat(name[:, 1], starts) != np.maximum.reduceat(name[:, 1], starts)
        kept = np.repeat(several, np.diff(np.r_[starts, len(signature)]))
        return pa.table({"doc_id": name[kept, 0], "signature": signature[kept]})

    index = _index_rows(written(named, "unsettled-sets"), read, percent, largest, SPARE_FINE, shingles)
    ties = written(index.groupBy("part").applyInArrow(tie, "doc_id long, signature long"), "family-ties")
    return written(component_labels(ties, "doc_id", "signature"), "families")


def _near_pairs(a: list[np.ndarray], b: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` of all similar pairs."""
    sizes = np.array([len(x) for x in (*a, *b)])
    values, column = np.unique(np.concatenate([*a, *b]), return_inverse=True)
    row = np.repeat(np.arange(len(sizes)), sizes)
    common = np.bincount(column, minlength=len(values)) > 1
    kept = common[column]
    column, row = (np.cumsum(common) - 1)[column[kept]], row[kept]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    shared = np.zeros((len(a), len(b)), np.float32)
    for start in range(0, int(common.sum()), COLUMNS):
        here = slice(*np.searchsorted(column, (start, start + COLUMNS)))
        has = np.zeros((len(sizes), COLUMNS), np.float32)
        has[row[here], column[here] - start] = 1
        shared += has[:len(a)] @ has[len(a):].T
    total = sizes[:len(a), None] + sizes[None, len(a):] - shared
    return np.nonzero(shared * 100 >= total * percent)


def _links_within(families: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b): stars that join all similar documents of each family. Blocks of
    a family are compared with each other as matrices, so a document's set is
    sent once for each block and no pair becomes a row."""
    counts = written(families.groupBy("label").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                     .select("label", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), "family-blocks")
    members = written(families.join(copied_if_small(counts, 16), "label"), "family-members")
    tiles = (sets.join(copied_if_small(members, 24), "doc_id")
             .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("label", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "doc_id", "shingles"))

    def compare(group: pa.Table) -> pa.Table:
        ids, block = (group.column(c).to_numpy() for c in ("doc_id", "block"))
        order = np.argsort(ids)
        found = [np.frombuffer(v.as_buffer(), np.uint64) for v in group.column("shingles")]
        first = [i for i in order if block[i] == block.min()]
        second = [i for i in order if block[i] == block.max()]
        x, y = _near_pairs([found[i] for i in first], [found[i] for i in second], percent)
        place = np.argsort(order)
        root = smallest_reached(len(ids), place[np.array(first)[x]], place[np.array(second)[y]])
        ids = ids[order]
        linked = root != np.arange(len(ids))
        return pa.table({"a": ids[root[linked]], "b": ids[linked]})

    return tiles.groupBy("label", "low", "high").applyInArrow(compare, "a long, b long")
