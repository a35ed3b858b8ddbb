"""Near-duplicate classes by consistent weighted sampling of TF-IDF shingles.

A text is a weighted set of five-word shingles: a shingle weighs its count
times the mean inverse document frequency (1 + log N / n) of its words.  Improved consistent
weighted sampling draws one shingle per hash function so that two texts agree
with the probability of their weighted Jaccard similarity; four draws make a
band, and texts that share a band meet in a bucket.

Equal texts are reduced to one first.  In a bucket, each text is first compared
with the most central one (whose other buckets are the fullest): edited copies
differ more from each other than from their common original, so this joins most
of a group at a cost that grows with its size only.  Texts of a bucket that are
still apart then meet in blocks of bounded size, where those whose draws and
weights allow the wanted similarity are compared too.  A block returns only links
that join two classes, fewer than it has texts.  Each comparison reads both whole
texts; linked texts, whatever the bucket, form a class.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.lines import regrouped
from mercato.llm.text import ALNUM, HashSet, distinct_in_text, mix, prefix_sums, range_hash, read_table, shingle_hashes, slices, text_bytes, word_counts, words
from mercato.operators.graph import connected_components
from mercato.session import stored

#: A text without such a character has no words.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
SHINGLE = 5
SIMILARITY = 0.8
BANDS, DRAWS = 11, 4
#: Words in fewer than one of so many documents all weigh the same.  It bounds the list of weights, and keeps the
#: words of a large group of copies from weighing much less than the edits between them.
RARE = 20
#: Texts of a bucket, and their bytes, that are compared at once with those of another block.
BLOCK, BLOCK_BYTES = 1024, 1 << 22

_RNG = np.random.default_rng(11)
_GAMMA = -np.log(1 - _RNG.random((2, 2, 1 << 16))).sum(axis=1).astype(np.float32)
_R, _INVERSE_R, _LOG_C = _GAMMA[0], 1 / _GAMMA[0], np.log(_GAMMA[1])
_ODD = _RNG.integers(1, 1 << 63, BANDS * DRAWS, dtype=np.uint64) | np.uint64(1)


class WordWeights:
    """Inverse document frequency of words; rare ones share the largest."""

    def __init__(self, hashes: np.ndarray, share: np.ndarray):
        order = np.argsort(hashes)
        self.common = HashSet(hashes[order])
        self.weights = (1 - np.log(share[order])).astype(np.float32)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        out = np.full(len(hashes), 1 + np.log(RARE), np.float32)
        at, which = self.common.find(hashes)
        out[at] = self.weights[which]
        return out


def word_weights(documents: DataFrame) -> WordWeights:
    """Weights of all words in at least one of ``RARE`` documents.

    At most ``RARE`` times a document's mean number of distinct words pass that
    bar, whatever the number of documents.
    """
    total = max(documents.count(), 1)
    counts = word_counts(documents, ALNUM, per_document=True)
    common = counts.where(F.col("n") * RARE >= total).toPandas()
    return WordWeights(common.word.to_numpy(np.int64).view(np.uint64), common.n.to_numpy(np.float64) / total)


def weighted_shingles(hashes: np.ndarray, bounds: np.ndarray, weights: WordWeights) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and weight of each text's distinct shingles."""
    shingles, first_word = shingle_hashes(hashes, bounds, SHINGLE)
    text = np.searchsorted(bounds, first_word, side="right") - 1
    first, count = distinct_in_text(shingles, text)
    sums = np.concatenate([[0], np.cumsum(weights.of(hashes), dtype=np.float64)])
    start = first_word[first]
    return text[first], shingles[first], (count * (sums[start + SHINGLE] - sums[start]) / SHINGLE).astype(np.float32)


def bands(text: np.ndarray, shingles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts that have shingles, and (texts, BANDS) numbers that each hold 16 bits of every draw of a band."""
    own, starts = np.unique(text, return_index=True)
    log_weight, low = np.log(weights), np.uint64(0xFFFF)
    drawn = np.zeros((BANDS, len(own)), np.uint64)
    for k, odd in enumerate(_ODD):
        u = shingles * odd
        u ^= u >> np.uint64(32)
        r, beta = (u & low).astype(np.intp), ((u >> np.uint64(16)) & low).astype(np.float32) / np.float32(65536)
        step = np.floor(log_weight * _INVERSE_R[r] + beta)
        log_a = _LOG_C[(u >> np.uint64(48)).astype(np.intp)] - _R[r] * (step - beta + 1)
        bits = log_a.view(np.uint32)  # as unsigned numbers in the order of the floats
        bits = np.where(bits >> 31, ~bits, bits | np.uint32(1 << 31)).astype(np.uint64)
        which = (u + step.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B1)) & np.uint64(0xFFFFFFFF)
        least = np.minimum.reduceat((bits << np.uint64(32)) | which, starts) & np.uint64(0xFFFFFFFF)
        drawn[k // DRAWS] = drawn[k // DRAWS] << np.uint64(16) | mix(least) & low
    return own, drawn.T


def signatures(documents: DataFrame, weights: WordWeights) -> DataFrame:
    """``doc_id``, ``text_id``, ``digest`` of the words (NULL without words), ``bytes`` and ``bands`` (empty below five words)."""

    def sign(batches):
        for part in slices(batches):
            data, ends = text_bytes(part.column("text"))
            hashes, bounds = words(data, ends)
            digest = range_hash(prefix_sums(hashes), bounds[:-1], bounds[1:]).view(np.int64)
            own, drawn = bands(*weighted_shingles(hashes, bounds, weights)) if len(hashes) >= SHINGLE else (np.zeros(0, np.int64), np.zeros((0, BANDS), np.uint64))
            has = np.zeros(part.num_rows + 1, np.int64)
            has[own + 1] = BANDS
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(has), pa.int32()), pa.array(np.ascontiguousarray(drawn).reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_id"), pa.array(digest, mask=np.diff(bounds) == 0), pa.array(np.diff(ends)), lists],
                names=["doc_id", "text_id", "digest", "bytes", "bands"],
            )

    rows = documents.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(sign, f"doc_id {kind}, text_id long, digest long, bytes long, bands array<long>")


def shared_buckets(texts: DataFrame) -> DataFrame:
    """Buckets of more than one text: ``bucket``, ``band``, ``digest``, ``bytes`` and the text's ``place`` by how central it is."""
    keys = texts.select("digest", "place.bytes", F.posexplode("place.bands").alias("band", "key"))
    keys = keys.select("digest", "bytes", "band", F.xxhash64("band", "key").alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    keyed = keys.join(regrouped(shared), "bucket")
    central = F.sum(F.log("n")).over(Window.partitionBy("digest"))
    return keyed.select("bucket", "band", "digest", "bytes", F.struct((-F.round(central, 6)).alias("rank"), "digest").alias("place"))


def central_pairs(keyed: DataFrame) -> DataFrame:
    """Pairs (``hub``, ``digest``) to compare: each text with the most central one of each of its buckets."""
    hubs = keyed.groupBy("bucket").agg(F.min("place").alias("hub")).select("bucket", F.col("hub.digest").alias("hub"))
    return keyed.join(regrouped(hubs), "bucket").where("hub != digest").select("hub", "digest").distinct()


def remaining_links(keyed: DataFrame, texts: DataFrame, documents: DataFrame, classes: DataFrame, weights: WordWeights, similarity: float) -> DataFrame:
    """Links (``hub``, ``digest``) of at least ``similarity`` that join different ``classes`` within a bucket.

    Draws agree as often as texts are similar; pairs are compared from four
    standard deviations below, in the first bucket they share.  A large bucket
    is split into blocks by hash, and every two blocks meet in a task of their
    own, so no task holds more than two blocks.
    """
    draws = BANDS * DRAWS
    least = draws * (similarity - 4 * (similarity * (1 - similarity) / draws) ** 0.5)

    def joined(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        digest, component, side = (group.column(c).to_numpy() for c in ("digest", "component", "side"))
        component, n, band = component.copy(), len(digest), group.column("band")[0].as_py()
        keys = group.column("bands").combine_chunks().flatten().to_numpy()
        drawn, keys = keys.view(np.uint16).reshape(-1, draws).T.copy(), keys.reshape(-1, BANDS).T[:band].copy()
        text, shingles, weight = weighted_shingles(*words(*text_bytes(group.column("text").combine_chunks())), weights)
        starts, total = np.searchsorted(text, np.arange(n + 1)), np.bincount(text, weight, n)
        which = np.unique(shingles, return_inverse=True)[1]
        own = np.zeros(len(which), np.float32)
        across, found = len(np.unique(side)) > 1, []
        for i in range(n - 1):
            later = slice(i + 1, n)
            near = component[later] != component[i]
            if across:
                near &= side[later] != side[i]
            near &= np.minimum(total[later], total[i]) >= (similarity - 1e-6) * np.maximum(total[later], total[i])
            others = i + 1 + np.flatnonzero(near)
            if len(others):
                others = others[~(keys[:, others] == keys[:, i, None]).any(axis=0) & ((drawn[:, others] == drawn[:, i, None]).sum(axis=0) >= least)]
            if not len(others):
                continue
            sizes = starts[others + 1] - starts[others]
            at = np.repeat(starts[others] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            mine = slice(starts[i], starts[i + 1])
            own[which[mine]] = weight[mine]
            shared = np.add.reduceat(np.minimum(own[which[at]], weight[at]), np.cumsum(sizes) - sizes, dtype=np.float64)
            own[which[mine]] = 0
            union = total[others] + total[i] - shared
            for j in others[shared >= (similarity - 1e-6) * union]:
                if component[j] != component[i]:
                    found.append((min(digest[i], digest[j]), max(digest[i], digest[j])))
                    component[component == component[j]] = component[i]
        return pa.table({"hub": pa.array([a for a, _ in found], pa.int64()), "digest": pa.array([b for _, b in found], pa.int64())})

    named = keyed.select("bucket", "band", "digest", "bytes").join(regrouped(classes), F.col("digest") == F.col("node"), "left")
    named = stored(named.select("bucket", "band", "digest", "bytes", F.coalesce("component", "digest").alias("component")))
    apart = named.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("bytes").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK), F.ceil(F.col("size") / BLOCK_BYTES)).cast("int")
    members = named.drop("bytes").join(regrouped(apart.where("low < high").select("bucket", blocks.alias("blocks"))), "bucket")
    members = stored(members.withColumn("side", F.pmod(F.xxhash64("digest"), "blocks").cast("int")))
    members = members.join(bodies(members, documents, texts), "digest")
    tiled = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tiled = tiled.withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")})
    pairs = tiled.select("bucket", "low", "high", "band", "side", "digest", "component", "bands", "text").groupBy("bucket", "low", "high")
    return stored(pairs.applyInArrow(joined, "hub long, digest long"))


def similar_pairs(pairs: DataFrame, weights: WordWeights, similarity: float) -> DataFrame:
    """Those of ``pairs`` whose texts (``hub_text``, ``text``) have at least the given weighted Jaccard similarity."""

    def compare(batches):
        for part in slices(slices(batches, "hub_text"), "text"):
            sides = []
            for name in ("hub_text", "text"):
                pair, shingles, weight = weighted_shingles(*words(*text_bytes(part.column(name))), weights)
                sides.append((mix(shingles + mix(pair.astype(np.uint64))), pair, weight))
            (a, pair, weight), (b, other, other_weight) = sides
            _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
            n = part.num_rows
            shared = np.bincount(pair[i], np.minimum(weight[i], other_weight[j]), n)
            union = np.bincount(pair, weight, n) + np.bincount(other, other_weight, n) - shared
            keep = pa.array(shared >= similarity * union - 1e-6 * union)
            yield part.select(["hub", "digest"]).filter(keep)

    return pairs.select("hub", "digest", "hub_text", "text").mapInArrow(compare, "hub long, digest long")


def bodies(needed: DataFrame, documents: DataFrame, texts: DataFrame) -> DataFrame:
    """``digest``, ``bands`` and the whole ``text`` of every digest in ``needed``."""
    places = texts.join(regrouped(needed.select("digest").distinct()), "digest").select("digest", "place.doc_id", "place.text_id", "place.bands")
    rows = documents.withColumn("text_id", F.xxhash64("text")).alias("d").join(
        regrouped(places).alias("p"), (F.col("d.text_id") == F.col("p.text_id")) & F.col("d.doc_id").eqNullSafe(F.col("p.doc_id"))
    )
    return stored(rows.select("digest", "bands", "text").dropDuplicates(["digest"]))


def central_links(pairs: DataFrame, documents: DataFrame, texts: DataFrame, weights: WordWeights, similarity: float) -> DataFrame:
    """Those of ``pairs`` whose whole texts, fetched from ``documents``, are similar."""
    pairs = stored(pairs)
    found = bodies(pairs.select("digest").union(pairs.select("hub")), documents, texts)
    compared = pairs.join(found.select("digest", "text"), "digest").join(found.select(F.col("digest").alias("hub"), F.col("text").alias("hub_text")), "hub")
    return stored(similar_pairs(compared, weights, similarity))


def near_duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Class of every document: ``doc_id``, ``text_id`` (hash of its text), ``class_key`` and ``class_id``.

    ``class_id`` is the smallest ``doc_id`` of the class.  Documents are of
    one class if their words are equal, or if links of at least the given
    similarity lead from one to the other.  Texts of fewer than five words are
    like equal ones only; a text without words (NULL, empty) is alone.
    Repeated rows share a class; rows without an id are classed, and their class
    has no id if no member has one.
    """
    documents = documents.select("doc_id", "text")
    weights = word_weights(documents)
    signed = stored(signatures(documents, weights))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id", "bytes", "bands")
    texts = stored(signed.where(F.col("digest").isNotNull()).groupBy("digest").agg(F.min(place).alias("place")))
    keyed = stored(shared_buckets(texts.where(F.col("place.bands").isNotNull())))
    linked = central_links(central_pairs(keyed), documents, texts, weights, similarity)
    classes = connected_components(linked, "hub", "digest")
    linked = linked.union(remaining_links(keyed, texts, documents, classes, weights, similarity))
    classes = connected_components(linked, "hub", "digest")
    named = texts.join(regrouped(classes), F.col("digest") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "digest").alias("component"), F.col("place.doc_id").alias("first_id")
    )
    names = named.groupBy("component").agg(F.min("first_id").alias("class_id"))
    of_text = named.join(regrouped(names), "component").select("digest", F.col("component").alias("class_key"), "class_id")
    joined = signed.join(regrouped(of_text), "digest", "left")
    return joined.select("doc_id", "text_id", "class_key", F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"))


def keep_one_of_each_class(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``documents`` with one row of each near-duplicate class: the first by ``doc_id``, rows without one last.

    Texts without words are no duplicates of one another and all stay.
    """
    classes = near_duplicate_classes(documents, similarity)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id")
    first = classes.where(F.col("class_key").isNotNull()).groupBy("class_key").agg(F.min(place).alias("place"))
    kept = first.select(F.col("place.doc_id").alias("kept_id"), F.col("place.text_id").alias("kept_text"))
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"), F.xxhash64("text").alias("text_id"))
    same = F.col("document.doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_id") == F.col("kept_text"))
    nth = F.row_number().over(Window.partitionBy("text_id", "document.doc_id").orderBy("text_id"))  # repeated rows
    chosen = rows.join(kept, same).withColumn("nth", nth).where("nth = 1").select("document.*")
    return chosen.unionByName(documents.where(F.col("text").isNull() | ~F.col("text").rlike(WORD)))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document, named by its smallest id."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents")).select("doc_id", "class_id")
