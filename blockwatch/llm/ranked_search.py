"""Ranked lexical search: the best documents for many queries at once, with shared work done once.

1. One pass over the documents writes their postings: for every document its length and how often it holds
   each term of the queries.  Document frequencies and the corpus length are counted from these.
2. The queries are mined for shared term sets.  Terms that occur in the same queries form one set.  Then the
   two sets that most queries have in common are joined to a larger one, again and again, until no two
   queries share another pair.  This gives a graph in which every set is a sum of terms or of two smaller
   sets, and every query is a sum of sets.
3. For a slab of documents the partial scores of each set are computed once, in the order of the graph, and
   each query adds up its own sets.  A task keeps only the best documents of each query, so what is shuffled
   doesn't grow with the documents in a task.

The score is BM25 in whole numbers.  Terms are compared by 64-bit hashes.

Rows: null and term-less documents are never found, and count for no statistic.  Repeated documents are ranked
one by one.  Rows of queries that are equal count once; different texts of one query id are one query.
Documents with equal scores are ranked by ascending id; documents without an id count, but are never ranked.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .wordbytes import ALPHANUMERIC, blocks, words

TOP = 20
INDEX_BYTES = 1 << 20  # queries served by one index of the documents
GRAPH_BYTES = 1 << 16  # queries that share one graph of term sets
SLAB = 1 << 22  # partial scores held at once

POSTINGS = "doc_id long, n_terms int, terms array<int>, counts array<int>"
FOUND = "query int, doc_id long, score long"


class SharedSets(NamedTuple):
    """The graph of one group of queries.

    Set k is the sum of the terms ``terms[starts[k]:starts[k + 1]]``; later sets are sums of the two
    sets in ``pairs``; query q is the sum of the sets ``members[firsts[q]:firsts[q + 1]]``.
    """

    terms: np.ndarray
    starts: np.ndarray
    pairs: list[tuple[int, int]]
    members: np.ndarray
    firsts: np.ndarray
    queries: np.ndarray


def shared_sets(queries: dict[int, list[int]]) -> SharedSets:
    """Mine the term sets that the given queries (number to terms, repeats included) have in common."""
    holders = defaultdict(list)
    for query, terms in queries.items():
        for term, times in Counter(terms).items():
            for repeat in range(times):
                holders[term, repeat].append(query)
    alike = defaultdict(list)
    for (term, _), where in holders.items():
        alike[tuple(where)].append(term)
    sets = {query: set() for query in queries}
    for k, where in enumerate(alike):
        for query in where:
            sets[query].add(k)

    shared = Counter(pair for own in sets.values() for pair in combinations(sorted(own), 2))
    heap = [(-n, pair) for pair, n in shared.items() if n > 1]
    heapq.heapify(heap)
    pairs: list[tuple[int, int]] = []
    while heap:
        n, pair = heapq.heappop(heap)
        if shared[pair] != -n:  # fewer queries share it since
            if shared[pair] > 1:
                heapq.heappush(heap, (-shared[pair], pair))
            continue
        new = len(alike) + len(pairs)
        pairs.append(pair)
        fresh: Counter = Counter()
        for own in sets.values():
            if own.issuperset(pair):
                own.difference_update(pair)
                for other in own:
                    for one in pair:
                        shared[min(one, other), max(one, other)] -= 1
                    fresh[other, new] += 1
                own.add(new)
        shared[pair] = 0
        shared.update(fresh)
        for joined, times in fresh.items():
            if times > 1:
                heapq.heappush(heap, (-times, joined))
    members = [sorted(own) for own in sets.values()]
    return SharedSets(
        np.array([t for terms in alike.values() for t in terms], np.int64),
        np.cumsum([0] + [len(terms) for terms in alike.values()])[:-1],
        pairs,
        np.array([m for own in members for m in own], np.int64),
        np.cumsum([0] + [len(own) for own in members])[:-1],
        np.array(list(sets), np.int64),
    )


def query_scores(graph: SharedSets, terms: np.ndarray) -> np.ndarray:
    """Scores of all queries of a graph, from the scores of each term (rows) in each document (columns)."""
    partial = np.empty((len(graph.starts) + len(graph.pairs), terms.shape[1]), np.int64)
    partial[: len(graph.starts)] = np.add.reduceat(terms[graph.terms], graph.starts, axis=0)
    for k, (a, b) in enumerate(graph.pairs, len(graph.starts)):
        np.add(partial[a], partial[b], out=partial[k])
    return np.add.reduceat(partial[graph.members], graph.firsts, axis=0)


def postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Length of each document, and its counts of the terms in ``vocabulary`` (sorted hashes)."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in blocks(batch.column(1)):
                split = words(data, bounds, ALPHANUMERIC)
                n_terms = np.diff(split.before)
                term = np.minimum(np.searchsorted(vocabulary, split.hashes), len(vocabulary) - 1)
                known = vocabulary[term] == split.hashes
                doc = np.repeat(np.arange(end - row), n_terms)[known]
                key, counts = np.unique(doc * len(vocabulary) + term[known], return_counts=True)
                offsets = pa.array(np.searchsorted(key, np.arange(end - row + 1) * len(vocabulary)), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(v, pa.int32())) for v in (key % len(vocabulary), counts)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:end], pa.array(n_terms, pa.int32()), *lists], names=["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(build, POSTINGS)


def best_documents(index: DataFrame, graphs: list[SharedSets], weights: np.ndarray, n_docs: int, length: int, top: int) -> DataFrame:
    """The ``top`` documents of each query in each task."""
    shared = index.sparkSession.sparkContext.broadcast((graphs, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graphs, weights = shared.value
        slab = max(1, SLAB // max(len(weights), *(len(g.starts) + len(g.pairs) for g in graphs)))
        best = np.zeros((3, 0), np.int64)  # queries, scores, documents
        least = np.ones(1 + max(int(g.queries.max()) for g in graphs), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, slab):
                rows = batch.slice(at, slab)
                ids = rows.column(0).to_numpy()
                sizes = np.array([75 + 25 * n * n_docs // length for n in rows.column(1).to_pylist()], np.int64)
                doc = np.repeat(np.arange(len(ids)), rows.column(2).value_lengths().to_numpy())
                term, times = (rows.column(k).flatten().to_numpy().astype(np.int64) for k in (2, 3))
                terms = np.zeros((len(weights), len(ids)), np.int64)
                terms[term, doc] = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * sizes[doc]))
                found = [best]
                for graph in graphs:
                    scores = query_scores(graph, terms)
                    query, doc = np.nonzero(scores >= least[graph.queries, None])
                    found.append(np.stack([graph.queries[query], scores[query, doc], ids[doc]]))
                best = np.concatenate(found, axis=1)
                best = best[:, np.lexsort((best[2], -best[1], best[0]))]
                first = np.searchsorted(best[0], best[0])
                rank = np.arange(len(first)) - first
                least[best[0][rank == top - 1]] = best[1][rank == top - 1]
                best = best[:, rank < top]
        query, scores, ids = best
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(ids), pa.array(scores)], names=["query", "doc_id", "score"])

    return index.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(search, FOUND)


def query_terms(texts: list[str]) -> list[np.ndarray]:
    """Term hashes of each text, in order."""
    found = []
    for row, end, data, bounds in blocks(pa.array(texts, pa.string())):
        split = words(data, bounds, ALPHANUMERIC)
        found += [split.hashes[a:b] for a, b in zip(split.before[:-1], split.before[1:])]
    return found


def ranked_documents(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents (``doc_id``, ``text``) for each of ``queries`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` (above 0).  Queries are taken in chunks
    of bounded size, each with an index of its own, so a task's memory doesn't grow with their number.
    """
    spark = docs.sparkSession
    texts = queries.select("item_id", "text").distinct()
    chunks = -(-(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // INDEX_BYTES) or 1
    ranked = texts.where("false").selectExpr("item_id", "0 AS rank", "0L AS doc_id", "0L AS score")
    for chunk in range(chunks):
        rows = texts.where(F.pmod(F.xxhash64("item_id"), F.lit(chunks)) == chunk).orderBy("text", "item_id").collect()
        hashes = query_terms([r.text for r in rows])
        vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
        if not len(vocabulary):
            continue
        ids = list(dict.fromkeys(r.item_id for r in rows))
        number = {item: k for k, item in enumerate(ids)}
        groups: list[dict[int, list[int]]] = [{}]
        size = 0
        terms = defaultdict(list)
        for row, own in zip(rows, hashes):
            terms[number[row.item_id]] += np.searchsorted(vocabulary, own).tolist()
        for query, own in terms.items():
            if size + 6 * len(own) > GRAPH_BYTES and groups[-1]:
                groups.append({})
                size = 0
            if own:
                groups[-1][query] = own
                size += 6 * len(own)
        index = materialize(postings(docs, vocabulary), "term-counts")
        n_docs, length = index.agg(F.count_if(F.col("n_terms") > 0), F.sum(F.col("n_terms").cast("long"))).first()
        if not n_docs:
            continue
        frequency = np.zeros(len(vocabulary), np.int64)
        for term, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            frequency[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in frequency.tolist()], np.int64)
        found = best_documents(index, [shared_sets(g) for g in groups if g], weights, n_docs, length, top)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        named = spark.createDataFrame(list(enumerate(ids)), texts.select(F.lit(0).alias("query"), "item_id").schema)
        ranked = ranked.unionByName(found.join(F.broadcast(named), "query").select("item_id", "rank", "doc_id", "score"))
    return ranked
