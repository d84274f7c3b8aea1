"""Joining documents whose word shingles overlap, by T-occurrence search.

Two shingle sets of Jaccard similarity s share at least T = s / (1 + s) times
the sum of their sizes. The search therefore needs no pair of documents that
do not occur together on enough inverted lists:

1. Shingles are dealt out by hash, packed in arrays, so each task holds whole
   inverted lists for its share of the shingles and knows which of them occur
   in one document only. Those can't link anything and stop there.
2. Every document gets its shared shingles back, rarest first. Only documents
   with enough of them stay; the rarest of these shingles, at least one of
   which any partner must have too, tie candidates into neighbourhoods.
3. Within a neighbourhood, every document queries the others: the short lists
   are merged, documents that occur on too few of them fall away, and the long
   lists are probed by binary search for what is missing to T.

Documents with equal shingle sets are one class throughout, so thousands of
copies cost as much as one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushlake.operators.components import components
from pushlake.llm.shingles import mix, shingle_hashes
from pushlake.session import materialize

TOKEN_BYTES = 6
TOKENS_PER_TASK = 2_000_000


def _least_shared(size: int, percent: int) -> int:
    """Shingles that a set of `size` shares at least with any set it links to."""
    return -(-percent * size // 100)


def _pack(tokens: np.ndarray) -> bytes:
    """The lower 48 bits of each token."""
    return tokens.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :TOKEN_BYTES].tobytes()


def _unpack(data: bytes) -> np.ndarray:
    raw = np.zeros((len(data) // TOKEN_BYTES, 8), dtype=np.uint8)
    raw[:, :TOKEN_BYTES] = np.frombuffer(data, dtype=np.uint8).reshape(-1, TOKEN_BYTES)
    return raw.view("<u8").reshape(-1)


def _set_class(tokens: np.ndarray) -> int:
    """A 64-bit digest of a sorted set; 0 for the empty one."""
    if not len(tokens):
        return 0
    places = mix(np.arange(1, len(tokens) + 1, dtype=np.uint64))
    return int(mix(np.bitwise_xor.reduce(mix(tokens + places), keepdims=True) + np.uint64(len(tokens))).view(np.int64)[0])


def shingle_classes(docs: DataFrame, words: int) -> DataFrame:
    """`doc_id, n_shingles, set_class` of every row of `docs`; the class of an empty set is null."""

    @F.pandas_udf("n_shingles long, set_class long")
    def run(texts: pd.Series) -> pd.DataFrame:
        sets = [shingle_hashes(text, words) for text in texts]
        return pd.DataFrame(
            {"n_shingles": [len(s) for s in sets], "set_class": [_set_class(s) for s in sets]}, dtype="int64"
        )

    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), run("text").alias("found"))
    return found.select(
        "doc_id", "found.n_shingles", F.expr("IF(found.n_shingles > 0, found.set_class, NULL)").alias("set_class")
    )


def _deal(parts: np.ndarray, n_parts: int, *columns: np.ndarray) -> Iterator[tuple]:
    """The rows of `columns` by part, in their order: `part, column, ...`."""
    order = np.argsort(parts, kind="stable")
    bounds = np.searchsorted(parts[order], np.arange(n_parts + 1))
    columns = [c[order] for c in columns]
    for part in range(n_parts):
        a, b = bounds[part], bounds[part + 1]
        if a < b:
            yield part, *[c[a:b] for c in columns]


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values without neighbouring repeats, and how often each follows itself."""
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    return values[starts], np.diff(np.r_[starts, len(values)])


POSTINGS = "part int, classes binary, counts binary, tokens binary, ranks binary"


def _posting_row(part: int, classes: np.ndarray, tokens: np.ndarray, ranks: bytes = b"") -> tuple:
    own, counts = _runs(classes)
    return part, own.astype("<i8").tobytes(), counts.astype("<u4").tobytes(), _pack(tokens), ranks


def _read_postings(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    classes = np.frombuffer(b"".join(rows["classes"]), dtype="<i8")
    counts = np.frombuffer(b"".join(rows["counts"]), dtype="<u4")
    return np.repeat(classes, counts), _unpack(b"".join(rows["tokens"]))


def _postings(docs: DataFrame, words: int, parts: int) -> DataFrame:
    """All shingles with the class of their set, dealt into `parts` by shingle."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = {}
            for text in batch["text"]:
                tokens = shingle_hashes(text, words)
                if len(tokens):
                    sets[_set_class(tokens)] = tokens
            if sets:
                tokens = np.concatenate(list(sets.values()))
                classes = np.repeat(np.fromiter(sets, dtype=np.int64), [len(s) for s in sets.values()])
                dealt = _deal((tokens % np.uint64(parts)).astype(np.int64), parts, classes, tokens)
                yield pd.DataFrame([_posting_row(*x) for x in dealt], columns=POSTINGS_COLUMNS)

    return docs.select("text").mapInPandas(run, POSTINGS)


POSTINGS_COLUMNS = ["part", "classes", "counts", "tokens", "ranks"]


def _shared_only(parts: int):
    """Keeps the shingles of a part that several classes have, dealt out by class, with a rank of rarity."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        classes, tokens = _read_postings(rows)
        order = np.lexsort((classes, tokens))
        classes, tokens = classes[order], tokens[order]
        once = np.r_[True, (tokens[1:] != tokens[:-1]) | (classes[1:] != classes[:-1])]
        classes, tokens = classes[once], tokens[once]
        _, counts = _runs(tokens)
        lists = np.repeat(counts, counts)
        classes, tokens, lists = classes[lists > 1], tokens[lists > 1], lists[lists > 1]
        ranks = np.minimum(255, 8 * np.log2(np.maximum(lists, 1))).astype(np.uint8)
        order = np.argsort(classes, kind="stable")
        classes, tokens, ranks = classes[order], tokens[order], ranks[order]
        dealt = _deal(classes % parts, parts, classes, tokens, ranks)
        return pd.DataFrame(
            [_posting_row(part, c, t, r.tobytes()) for part, c, t, r in dealt], columns=POSTINGS_COLUMNS
        )

    return run


def _candidates(percent: int):
    """Classes that share enough shingles to have a partner: their shared shingles, rarest first."""

    def run(rows: pd.DataFrame, sizes: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(sizes):
            classes, tokens = _read_postings(rows)
            ranks = np.frombuffer(b"".join(rows["ranks"]), dtype=np.uint8)
            order = np.lexsort((tokens, ranks, classes))
            classes, tokens = classes[order], tokens[order]
            own, counts = _runs(classes)
            ends = np.cumsum(counts)
            size_of = dict(zip(sizes["set_class"], sizes["n_shingles"]))
            for set_class, shared, end in zip(own.tolist(), counts.tolist(), ends.tolist()):
                size = size_of[set_class]
                # Any partner has one of the first size - least + 1 shingles; those of one class come first.
                first = shared - _least_shared(size, percent) + 1
                if first > 0:
                    out.append((set_class, size, first, _pack(tokens[end - shared : end])))
        return pd.DataFrame(out, columns=["set_class", "size", "first", "tokens"])

    return run


def _explode_first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        tokens = [_unpack(t[: TOKEN_BYTES * n]) for t, n in zip(batch["tokens"], batch["first"])]
        if tokens:
            yield pd.DataFrame(
                {
                    "token": np.concatenate(tokens).astype(np.int64),
                    "set_class": np.repeat(batch["set_class"].to_numpy(), batch["first"].to_numpy()),
                }
            )


class _Roots:
    """Union-find over positions."""

    def __init__(self, n: int) -> None:
        self.parent = np.arange(n)

    def find(self, i: int) -> int:
        parent = self.parent
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return int(i)

    def of(self, items: np.ndarray) -> np.ndarray:
        roots = self.parent[items]
        while True:
            above = self.parent[roots]
            if np.array_equal(above, roots):
                return roots
            roots = above


def linked_classes(sizes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links `(i, j)` that connect all sets of the required similarity, found by DivideSkip.

    `sizes` counts all shingles of a set, `sets` has those that occur in other
    sets too. Pairs that are connected already are not compared again.
    """
    n = len(sets)
    owners = np.repeat(np.arange(n), [len(s) for s in sets])
    tokens, ids = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.lexsort((owners, ids))
    lists, length = owners[order], np.bincount(ids, minlength=len(tokens))
    start = np.r_[0, np.cumsum(length)]
    bounds = np.r_[0, np.cumsum([len(s) for s in sets])]
    by_value = [np.sort(ids[bounds[i] : bounds[i + 1]]) for i in range(n)]
    roots, links = _Roots(n), []
    for query in range(n):
        own = by_value[query]
        least = _least_shared(int(sizes[query]), percent)
        own = own[np.argsort(length[own], kind="stable")]
        longest = int(length[own[-1]]) if len(own) else 0
        # So many long lists are left for probing; a partner is on `need` short ones at least.
        n_long = min(least - 1, int(least / (0.05 * math.log2(longest + 1) + 1)))
        short, long_lists = own[: len(own) - n_long], np.sort(own[len(own) - n_long :])
        need = least - n_long
        if len(short) < need:
            continue
        merged = np.sort(np.concatenate([lists[start[t] : start[t + 1]] for t in short.tolist()]), kind="stable")
        found, times = _runs(merged)
        keep = (times >= need) & (found != query)
        found, times = found[keep], times[keep]
        new = roots.of(found) != roots.find(query)
        for other, count in zip(found[new].tolist(), times[new].tolist()):
            a, b = roots.find(query), roots.find(other)
            if a == b:
                continue
            theirs = by_value[other]
            at = np.searchsorted(theirs, long_lists)
            shared = count + int(np.count_nonzero(theirs[np.minimum(at, len(theirs) - 1)] == long_lists))
            if 100 * shared >= percent * (int(sizes[query]) + int(sizes[other]) - shared):
                roots.parent[max(a, b)] = min(a, b)
                links.append((query, other))
    return links


def _search(percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        classes = rows["set_class"].to_numpy()
        links = linked_classes(rows["size"].to_numpy(), [_unpack(t) for t in rows["tokens"]], percent)
        return pd.DataFrame([(classes[a], classes[b]) for a, b in links], columns=["a", "b"]).astype("int64")

    return run


def ngram_join(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """`doc_id, n_shingles, component_id` for every row of `docs`.

    A document's set holds its distinct runs of `words` words; one with fewer
    words has a single run. Two documents link when 100 * intersection >=
    `percent` * union, and `component_id` is the smallest document id reachable
    by links, the document's own included. Null texts and texts without words
    have an empty set and link to nothing. Rows that repeat an id keep a row
    each; a null id takes part and counts as larger than all others.

    Hashes of 64 bits stand for sets and of 48 bits for shingles within a pair.
    """
    spark = docs.sparkSession
    classes = materialize(shingle_classes(docs, words))
    by_class = classes.where("set_class IS NOT NULL").groupBy("set_class").agg(
        F.first("n_shingles").alias("n_shingles"), F.min("doc_id").alias("first_id")
    )
    total = by_class.agg(F.sum("n_shingles")).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / TOKENS_PER_TASK))
    shared = _postings(docs, words, parts).groupBy("part").applyInPandas(_shared_only(parts), POSTINGS)
    sizes = by_class.select(
        F.pmod("set_class", F.lit(parts)).cast("int").alias("part"), "set_class", "n_shingles"
    )
    found = materialize(
        shared.groupBy("part")
        .cogroup(sizes.groupBy("part"))
        .applyInPandas(_candidates(percent), "set_class long, size long, first int, tokens binary")
    )
    # Classes that share one of their rarest shingles form a neighbourhood.
    first = found.select("set_class", "first", "tokens").mapInPandas(_explode_first, "token long, set_class long")
    lowest = first.groupBy("token").agg(F.min("set_class").alias("lowest"), F.max("set_class").alias("highest"))
    near = components(
        first.join(lowest.where("lowest < highest"), "token").select("set_class", "lowest"), "set_class", "lowest"
    )
    grouped = materialize(near.select(F.col("node").alias("set_class"), F.col("component").alias("area")))
    # A large neighbourhood is cut into blocks, and every two blocks are searched together.
    weights = (
        found.join(grouped, "set_class")
        .groupBy("area")
        .agg(F.ceil(F.sum(F.length("tokens")) / (TOKEN_BYTES * TOKENS_PER_TASK)).cast("int").alias("blocks"))
    )
    block = F.pmod(F.xxhash64("set_class"), F.col("blocks")).cast("int")
    searched = (
        found.join(grouped, "set_class")
        .join(weights, "area")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "area",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            "set_class",
            "size",
            "tokens",
        )
        # Otherwise all blocks of a neighbourhood would stay where the join by `area` put them.
        .repartition("area", "low", "high")
        .groupBy("area", "low", "high")
        .applyInPandas(_search(percent), "a long, b long")
    )
    linked = components(searched, "a", "b").withColumnRenamed("node", "set_class")
    of_class = by_class.join(linked, "set_class", "left").withColumn(
        "component", F.coalesce("component", "set_class")
    )
    smallest = of_class.groupBy("component").agg(F.min("first_id").alias("component_id"))
    result = of_class.join(smallest, "component").select("set_class", "component_id")
    return classes.join(result, "set_class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
