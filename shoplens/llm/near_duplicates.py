"""Link documents whose sets of word shingles are similar, by partitioning the universe.

Shingles are hashed into segments.  Two similar sets differ in few shingles, so by the
pigeonhole principle some segments hold the same subset in both.  Each subset is a key;
for short sets, so are the subsets that lack one shingle, which tolerate a difference and
need fewer segments.  Sizes are dealt into bands, each with its own number of segments,
and a set takes part in its band and in the one below.  Equal sets are found by a key of
the whole set.  Others that share a key are first compared with its leads, the documents
of the smallest and the largest id among them, which joins most groups at little cost.

Similar documents that are no leads may still stand in different groups.  They hold keys
that reach over groups, so all documents with enough such keys are gathered in clusters by
these keys, and each cluster's groups are compared with each other, block by block.
Many documents with one passage in common chain to large clusters, which are first split
by their rare shingles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.graphs import components
from shoplens.llm.packs import exchange, expand, ragged, squeeze
from shoplens.llm.storage import stored, written
from shoplens.llm.tokens import Words, by_bucket, gather, mix, windows, word_hashes

SHINGLE = 5
SIMILAR = 75  # per cent
SHORT = 48  # shingles, up to which sets have keys that lack one
#: Part of a long set's keys that a lead must share to be compared at once; other pairs are left to the clusters.
LEAST_LED = 1 / 24
#: Similar long sets share a sixth of their keys or more on average; that it is less than this part has a chance below one in a million.
LEAST_SHARED = 1 / 40
BLOCK = 1 << 20  # shingles of documents that a task compares with as many others

_OUT = ("doc_id long, n_shingles long, copy_of long, pivot boolean, shingles array<long>, partners array<long>, "
        "least int, shared array<long>")


def shingle_sets(words: Words, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles and the number of the text; a shorter text is one shingle."""
    hashes, starts = windows(words, size)
    text, found = words.text[starts], [hashes]
    texts = [text]
    counts = words.ends - words.begins
    for short in range(1, size):
        hashes, starts = windows(words, short)
        of = words.text[starts]
        whole = counts[of] == short
        found.append(mix(hashes[whole] + np.uint64(short)))
        texts.append(of[whole])
    hashes, text = np.concatenate(found), np.concatenate(texts)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (np.diff(hashes) != 0) | (np.diff(text) != 0)
    return hashes[new], text[new]


def band_of(sizes: np.ndarray) -> np.ndarray:
    """Bands whose largest size is at most 4/3 of the smallest, so similar sets are at most one band apart."""
    return np.floor(np.log(np.maximum(sizes, 1)) / np.log(100 / SIMILAR) + 1e-9).astype(np.int64)


def allocation(band: int) -> tuple[int, int]:
    """Number of segments of a band, and of independent partitions that also index one-deletion subsets (0: none).

    Deletion subsets cost a key for each shingle and segment subsets one for each segment, so
    long sets use the latter.  Their segments are as many as leave some dozens unharmed by the
    largest possible difference.
    """
    largest = int((100 / SIMILAR) ** (band + 1)) + 1
    differences = largest // 3
    if largest <= SHORT:
        return differences // 2 + 1, 3
    return max(largest // 4, 40), 0


def subset_keys(shingles: np.ndarray, text: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of every set, in its own band and the one below, and the number of the text."""
    keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for below in (0, 1):
        bands = band_of(sizes) - below
        plans = np.array([allocation(band) if band >= 0 else (1, 0) for band in range(-1, int(bands.max(initial=-1)) + 1)])
        for partition in range(max(1, int(plans[:, 1].max()))):
            plan = plans[bands + 1]
            used = (bands >= 0) & ((plan[:, 1] > partition) | (partition == 0))
            here = used[text]
            tokens, owner = mix(shingles[here] + np.uint64(partition + 1)), text[here]
            offset = np.cumsum(np.where(used, plan[:, 0], 0)) - np.where(used, plan[:, 0], 0)
            segment = (tokens >> np.uint64(20)) % plan[owner, 0].astype(np.uint64)
            at = offset[owner] + segment.astype(np.int64)
            sums = np.zeros(int(np.where(used, plan[:, 0], 0).sum()), np.uint64)
            np.add.at(sums, at, tokens)
            place = mix(segment + (bands[owner].astype(np.uint64) << np.uint64(40)) + (np.uint64(partition) << np.uint64(60)))
            first = np.unique(at, return_index=True)[1]
            keys.append(mix(sums[at[first]] + place[first]))
            owners.append(owner[first])
            lacking = (plan[owner, 1] > 0) & (sums[at] != tokens)  # never the empty subset, which all share
            keys.append(mix(sums[at[lacking]] - tokens[lacking] + place[lacking]))
            owners.append(owner[lacking])
    return np.concatenate(keys), np.concatenate(owners)


def _keyed(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Shingles and their text, sizes, ids; keys sorted, with their text and whether they stand for its whole set."""
    words = word_hashes(table["text"], lower=True)
    shingles, text = shingle_sets(words)
    sizes = np.bincount(text, minlength=table.num_rows)
    keys, owner = subset_keys(shingles, text, sizes)
    sums = np.zeros(len(sizes), np.uint64)
    np.add.at(sums, text, mix(shingles))
    some = np.flatnonzero(sizes)
    whole = np.arange(len(keys) + len(some)) >= len(keys)
    keys, owner = np.concatenate([keys, mix(sums[some] + sizes[some].astype(np.uint64))]), np.concatenate([owner, some])
    ids = table["doc_id"].to_numpy()
    order = np.lexsort((ids[owner], keys))
    keys, owner, whole = keys[order], owner[order], whole[order]
    new = np.ones(len(keys), bool)
    new[1:] = np.diff(keys) != 0
    return shingles, text, sizes, ids, keys, owner, whole, new


def shingled(docs: DataFrame) -> DataFrame:
    """Per document its set's size, the original it copies, and what comparisons need: shingles and partners."""

    def ask(table: pa.Table, buckets: int):
        _, _, _, ids, keys, owner, _, new = _keyed(table)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(keys)) - 1
        keys, low, high = keys[first], ids[owner[first]], ids[owner[last]] if len(first) else ids[:0]
        for bucket, part in by_bucket(keys, buckets):
            yield bucket, squeeze((keys[part], low[part], high[part] - low[part]), level=1)

    def answer(bodies: list[bytes]) -> list[bytes]:
        asked = [expand(body) for body in bodies]
        order, begins, group = gather([keys for keys, _, _ in asked])
        low = np.concatenate([part for _, part, _ in asked])
        high = low + np.concatenate([more for _, _, more in asked])
        low[order] = np.minimum.reduceat(low[order], begins)[group]
        high[order] = np.maximum.reduceat(high[order], begins)[group]
        more = high - low
        low[more == 0] = 0  # a key of one document alone
        cuts = np.cumsum([len(keys) for keys, _, _ in asked])[:-1]
        return [squeeze(part, level=1) for part in zip(np.split(low, cuts), np.split(more, cuts), strict=True)]

    def finish(table: pa.Table, replies: dict[int, bytes], buckets: int) -> pa.Table:
        shingles, text, sizes, ids, keys, owner, whole, new = _keyed(table)
        distinct = keys[new]
        low, more = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
        for bucket, part in by_bucket(distinct, buckets):
            low[part], more[part] = expand(replies[bucket])
        number = np.cumsum(new) - 1
        held = np.where(sizes > 4 / 3 * SHORT, np.bincount(owner, minlength=len(ids)), 0)
        led, least = LEAST_LED * held, np.maximum(np.floor(LEAST_SHARED * held), 1)
        shared = more[number] > 0
        keys, owner, whole, low, high = keys[shared], owner[shared], whole[shared], low[number][shared], (low + more)[number][shared]
        copy_of = ids.copy()
        copy_of[owner[whole]] = low[whole]
        keys, owner, low, high = keys[~whole], owner[~whole], low[~whole], high[~whole]
        leads = np.bincount(owner[(ids[owner] == low) | (ids[owner] == high)], minlength=len(ids))
        pivot = (leads > 0) & (leads >= led / 2)  # a partner's own least number may be somewhat smaller
        # A copy leaves comparisons to its original, which has the same keys.
        asks = copy_of[owner] == ids[owner]
        pairs = np.concatenate([np.column_stack([owner[asks], end[asks]]) for end in (low, high)])
        pairs, times = np.unique(pairs[ids[pairs[:, 0]] != pairs[:, 1]], axis=0, return_counts=True)
        pairs = pairs[times >= led[pairs[:, 0]]]
        partners = np.searchsorted(pairs[:, 0], np.arange(len(ids) + 1))
        # With enough shared keys, whoever holds them, a document may have links that its leads do not show.
        enough = asks & (np.bincount(owner, minlength=len(ids)) >= least)[owner]
        order = np.argsort(owner[enough], kind="stable")
        begins = np.searchsorted(owner[enough][order], np.arange(len(ids) + 1))
        needed = pivot | (np.diff(partners) > 0) | (np.diff(begins) > 0)
        ends = np.concatenate([[0], np.cumsum(np.where(needed, sizes, 0))])
        return pa.table({
            "doc_id": pa.array(ids, pa.int64()), "n_shingles": pa.array(sizes, pa.int64()),
            "copy_of": pa.array(copy_of, pa.int64()), "pivot": pa.array(pivot),
            "shingles": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(shingles[needed[text]].view(np.int64))),
            "partners": pa.ListArray.from_arrays(pa.array(partners, pa.int32()), pa.array(pairs[:, 1], pa.int64())),
            "least": pa.array(least.astype(np.int32)),
            "shared": pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(keys[enough][order].view(np.int64))),
        })

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return written(exchange(rows, "text", ask, answer, finish, _OUT))


def led_links(sets: DataFrame) -> DataFrame:
    """Links (doc_id, partner) between documents and the leads of their keys."""
    one = sets.where(F.size("partners") > 0).select("doc_id", "shingles", F.explode("partners").alias("partner"))
    other = sets.where("pivot").select(F.col("doc_id").alias("partner"), F.col("shingles").alias("others"))
    both = one.join(other, "partner").withColumn("same", F.size(F.array_intersect("shingles", "others")))
    either = F.size("shingles") + F.size("others") - F.col("same")
    return both.where(100 * F.col("same") >= SIMILAR * either).select("doc_id", "partner")


def _compare_blocks(one: pa.Table, other: pa.Table) -> pa.Table:
    """Links that join the groups of two blocks of documents, none between groups that others join already."""
    found = [np.zeros((0, 2), np.int64)]
    if one.num_rows and other.num_rows:
        sets = other["shingles"].combine_chunks()
        sizes = sets.value_lengths().to_numpy()
        shingles = sets.flatten().to_numpy()
        order = np.argsort(shingles, kind="stable")
        holder = np.repeat(np.arange(len(sizes)), sizes)[order]
        known, begins = np.unique(shingles[order], return_index=True)
        counts = np.diff(np.append(begins, len(shingles)))
        groups, group = np.unique(np.concatenate([one["own"].to_numpy(), other["own"].to_numpy()]), return_inverse=True)
        mine, theirs, joined = group[:one.num_rows], group[one.num_rows:], np.arange(len(groups))
        for own, values in zip(mine.tolist(), one["shingles"].combine_chunks(), strict=True):
            values = values.values.to_numpy()
            at = np.minimum(np.searchsorted(known, values), len(known) - 1)
            at = at[known[at] == values]
            same = np.bincount(holder[ragged(begins[at], counts[at])], minlength=len(sizes))
            hits = np.unique(joined[theirs[100 * same >= SIMILAR * (len(values) + sizes - same)]])
            hits = hits[hits != joined[own]]
            if len(hits):
                found.append(np.column_stack([np.full(len(hits), groups[own]), groups[hits]]))
                joined[np.isin(joined, hits)] = joined[own]
    pairs = np.concatenate(found)
    return pa.table({"doc_id": pa.array(pairs[:, 0], pa.int64()), "partner": pa.array(pairs[:, 1], pa.int64())})


def split_clusters(docs: DataFrame) -> DataFrame:
    """Deal documents into clusters anew, such that similar ones of different groups still meet; others are left out.

    Put any two similar sets in one common order: the first shingle that they share is among
    the first quarter of both.  The order begins with the rarest shingles, so a passage that
    many documents hold joins only those that hold little else.
    """
    each = docs.select("doc_id", "own", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    held = each.groupBy("shingle").agg(F.count("*").alias("times"), (F.min("own") < F.max("own")).alias("across")).where("times > 1")
    of_doc = Window.partitionBy("doc_id")
    # Shingles of one document alone come first and join nothing.
    place = F.col("size") - F.count("*").over(of_doc) + F.row_number().over(of_doc.orderBy("times", "shingle"))
    early = each.join(held, "shingle").withColumn("place", place).where(
        F.col("across") & (F.col("place") <= F.col("size") - F.ceil(F.col("size") * SIMILAR / 100) + 1))
    early = written(early.select("doc_id", "shingle"))
    leads = early.groupBy("shingle").agg(F.min("doc_id").alias("lead"))
    clusters = components(early.join(leads, "shingle").select("doc_id", "lead"), "doc_id", "lead")
    return docs.drop("cluster").join(clusters.toDF("doc_id", "cluster"), "doc_id").select(*docs.columns)


def overlooked_links(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Links (doc_id, partner) that join different groups, each named by its smallest document."""
    held = sets.where(F.size("shared") > 0).select("doc_id", "least", F.explode("shared").alias("key"))
    held = held.join(groups.toDF("doc_id", "own"), "doc_id", "left").withColumn("own", F.coalesce("own", "doc_id"))
    across = held.groupBy("key").agg(F.min("own").alias("low"), F.max("own").alias("high"), F.min("doc_id").alias("lead"))
    held = written(held.join(across.where("low <> high").select("key", "lead"), "key").select("doc_id", "own", "least", "lead"))
    able = held.groupBy("doc_id", "own", "least").count().where("count >= least").select("doc_id", "own")
    clusters = components(held.join(able, ["doc_id", "own"], "left_semi").select("doc_id", "lead"), "doc_id", "lead")
    docs = written(able.join(clusters.toDF("doc_id", "cluster"), "doc_id").join(sets.select("doc_id", "shingles"), "doc_id")
                  .select("cluster", "own", "doc_id", "shingles"))
    large = stored(docs.groupBy("cluster").agg(F.sum(F.size("shingles")).alias("size")).where(F.col("size") > BLOCK).select("cluster"))
    if not large.isEmpty():
        docs = written(docs.join(F.broadcast(large), "cluster", "left_anti").unionByName(
            split_clusters(docs.join(F.broadcast(large), "cluster", "left_semi"))))

    # The largest group of a cluster need not be compared with itself, so it stands on one side only.
    sizes = docs.groupBy("cluster", "own").agg(F.sum(F.size("shingles")).alias("size"))
    plan = sizes.groupBy("cluster").agg(F.sum("size").alias("all"), F.max(F.struct("size", "own")).alias("main")).where("all > main.size")
    plan = F.broadcast(stored(plan.select(
        "cluster", F.col("main.own").alias("main"), F.ceil((F.col("all") - F.col("main.size")) / BLOCK).cast("int").alias("rows"),
        F.ceil(F.col("all") / BLOCK).cast("int").alias("columns"))))
    part = lambda of: F.pmod(F.xxhash64("doc_id"), F.col(of)).cast("int")
    every = lambda of: F.explode(F.sequence(F.lit(0), F.col(of) - 1))
    # Both sides name their columns anew, or Spark could not tell them apart.
    left, right = (docs.join(plan, "cluster").toDF("cluster", "own", "doc_id", "shingles", "main", "rows", "columns") for _ in range(2))
    one = left.where("own <> main").select("cluster", "own", "shingles", part("rows").alias("row"), every("columns").alias("column"))
    two = right.select("cluster", "own", "shingles", every("rows").alias("row"), part("columns").alias("column"))
    block = ["cluster", "row", "column"]
    return one.groupBy(*block).cogroup(two.groupBy(*block)).applyInArrow(_compare_blocks, "doc_id long, partner long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document the size of its shingle set and the smallest ``doc_id`` that links reach.

    Documents link when their sets of distinct five-word shingles have a Jaccard similarity
    of 0.75 or more.  Words are lower-cased (A-Z) runs of characters other than ASCII white
    space.  A text of fewer words is one shingle; a null or empty one links with nothing.
    """
    sets = shingled(docs)
    copies = sets.where("copy_of <> doc_id").select("doc_id", F.col("copy_of").alias("partner"))
    groups = components(led_links(sets).unionAll(copies), "doc_id", "partner")
    more = overlooked_links(sets, groups)
    found = components(groups.toDF("doc_id", "partner").unionAll(more), "doc_id", "partner").withColumnRenamed("id", "doc_id")
    return sets.select("doc_id", "n_shingles").join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
