"""Ranked lexical search: the best documents for each of a set of queries.

Documents are dealt out to tasks, each of which indexes its own and searches them for all queries with the
corpus's word statistics. Within a task the short posting lists of a query are added up term by
term. Their sums then are one more list, with the greatest sum as its bound, beside the long lists, and
documents are scored in order, skipping those that the lists' bounds keep out of the best.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.window import Window

from furrow.llm.batches import pieces, texts
from furrow.llm.decontaminate import words
from furrow.workspace import materialize

#: Bytes of query texts that are searched for at a time; more queries make further passes over the documents.
QUERY_BYTES = 1 << 20
#: Postings indexed at a time, some 100 MB.
SEGMENT = 1 << 21
#: Lists of fewer than one in this many documents are short.
SHORT = 32
#: Documents scored together.
WINDOW = 2048


class Segment:
    """Posting lists of some documents, numbered from 0, with each posting's share of the score."""

    def __init__(self, document: np.ndarray, term: np.ndarray, score: np.ndarray, size: int):
        order = np.lexsort((document, term))
        self.document, self.score, self.size = document[order], score[order], size
        terms, first = np.unique(term[order], return_index=True)
        self.place = dict(zip(terms.tolist(), zip(first.tolist(), [*first[1:].tolist(), len(order)])))

    def lists(self, terms: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
        found = (self.place[t] for t in terms if t in self.place)
        return [(self.document[a:b], self.score[a:b]) for a, b in found]

    def best(self, terms: list[int], top: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and scores of the ``top`` documents, highest first and then by number; none has score 0."""
        lists = self.lists(terms)
        short = [x for x in lists if len(x[0]) * SHORT < self.size]
        lists = [x for x in lists if len(x[0]) * SHORT >= self.size]
        least = 1
        if short:
            documents, scores = (np.concatenate(x) for x in zip(*short))
            documents, at = np.unique(documents, return_inverse=True)
            sums = np.zeros(len(documents), np.int64)
            np.add.at(sums, at, scores)
            lists.append((documents, sums))
            if len(sums) >= top:  # scores only grow from here
                least = max(int(np.partition(sums, -top)[-top]), 1)
        lists.sort(key=lambda x: int(x[1].max()))
        bounds = np.cumsum([int(x[1].max()) for x in lists])
        leaders, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for start in range(0, self.size, WINDOW):
            # A document that is only in lists whose bounds together stay below the best is not looked at.
            leading = int(np.searchsorted(bounds, least))
            if leading == len(lists):
                break
            total = np.zeros(min(WINDOW, self.size - start), np.int64)
            for documents, values in lists[leading:]:
                a, b = np.searchsorted(documents, (start, start + len(total)))
                total[documents[a:b] - start] += values[a:b]
            some = np.flatnonzero(total)
            total = total[some]
            for (documents, values), bound in zip(lists[:leading][::-1], bounds[:leading][::-1]):
                open_ = total + bound >= least
                some, total = some[open_], total[open_]
                at = np.minimum(np.searchsorted(documents, some + start), len(documents) - 1)
                total += np.where(documents[at] == some + start, values[at], 0)
            good = total >= least
            leaders, scores = np.concatenate((leaders, some[good] + start)), np.concatenate((scores, total[good]))
            order = np.lexsort((leaders, -scores))[:top]
            leaders, scores = leaders[order], scores[order]
            if len(scores) == top:
                least = max(least, int(scores[-1]))
        return leaders, scores


def shares(counts: np.ndarray, lengths: np.ndarray, owner: np.ndarray, weights: np.ndarray, n_docs: int, n_words: int) -> np.ndarray:
    """What each posting adds to a score: its word's weight times how often the document has the word, levelling off sooner in short documents.

    ``counts``, ``owner`` (a number into ``lengths``) and ``weights`` have one entry for each posting.
    """
    norm = np.array([10 + 90 * n * n_docs // n_words for n in lengths.tolist()], np.int64)  # Python's integers do not overflow
    return weights * ((1_000_000_000 * counts) // (1000 * counts + 8 * norm[owner]))


def _count_words(docs: DataFrame, vocabulary) -> DataFrame:
    """``id``, ``n`` (words), and ``terms`` with their ``counts`` for documents (id, body) that have words."""

    def run(batches):
        known = vocabulary.value
        for batch in batches:
            for part in pieces(batch, "body"):
                rows = []
                for i, data in enumerate(texts(part, "body")):
                    found = words(data)
                    if found:
                        counted = Counter(found)
                        some = counted.keys() & known.keys()
                        rows.append((i, len(found), [known[w] for w in some], [counted[w] for w in some]))
                at, n, terms, counts = zip(*rows) if rows else ([], [], [], [])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(at, pa.int64())), pa.array(n, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                    names=["id", "n", "terms", "counts"],
                )

    return docs.mapInArrow(run, "id bigint, n bigint, terms array<int>, counts array<bigint>")


def _segments(batches):
    """Batches of (id, n, terms, counts) joined to tables of about ``SEGMENT`` postings."""
    held, size = [], 0
    for batch in batches:
        for part in pieces(batch, "counts"):
            held.append(part)
            size += len(part.column("counts").flatten())
            if size >= SEGMENT:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _search(index: DataFrame, queries, weights, n_docs: int, n_words: int, top: int, item_type: T.DataType) -> DataFrame:
    """The best documents of each task for each of ``queries`` (item, terms)."""
    arrow_type = to_arrow_type(item_type)

    def run(batches):
        for table in _segments(batches):
            table = table.sort_by([("id", "ascending")])  # null last
            terms = table.column("terms").combine_chunks()
            owner = np.repeat(np.arange(table.num_rows), np.diff(terms.offsets.to_numpy()))
            term = terms.flatten().to_numpy()
            counts = table.column("counts").combine_chunks().flatten().to_numpy()
            score = shares(counts, table.column("n").to_numpy(), owner, weights.value[term], n_docs, n_words)
            segment = Segment(owner[score > 0], term[score > 0], score[score > 0], table.num_rows)
            items, found, scores = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for item, wanted in queries.value:
                documents, values = segment.best(wanted, top)
                items += [item] * len(documents)
                found.append(documents)
                scores.append(values)
            ids = table.column("id").combine_chunks().take(pa.array(np.concatenate(found)))
            yield pa.RecordBatch.from_arrays([pa.array(items, arrow_type), ids, pa.array(np.concatenate(scores))], names=["item", "id", "score"])

    schema = T.StructType([T.StructField("item", item_type), T.StructField("id", T.LongType()), T.StructField("score", T.LongType())])
    return index.mapInArrow(run, schema)


def search(
    docs: DataFrame, queries: DataFrame, doc_id: str = "doc_id", text: str = "text", query_id: str = "item_id", query_text: str = "text", top: int = 10
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``top`` documents for each query.

    Words are runs of letters, digits and non-ASCII characters, of which only A-Z are lower-cased. Rare words
    weigh more, and each word of a query counts once. Equal scores are ranked by document id, null
    last; documents of score 0 are not returned, and so neither are null or empty ones. Queries of
    one id, null included, count as one; rows of documents with equal ids are ranked apart.
    Query texts are searched for in groups of about ``QUERY_BYTES``; a group's words and their
    counts are what the driver and each task hold.
    """
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bodies = docs.select(F.col(f"`{doc_id}`").cast("bigint").alias("id"), F.col(f"`{text}`").alias("body"))
    asked = queries.select(F.col(f"`{query_id}`").alias("item"), F.col(f"`{query_text}`").alias("body"))
    item_type = asked.schema["item"].dataType
    groups = 1 + (asked.agg(F.sum(F.octet_length("body"))).first()[0] or 0) // QUERY_BYTES
    found = []
    for group in range(groups):
        wanted: dict = {}
        vocabulary: dict[bytes, int] = {}
        for row in asked.where(F.pmod(F.xxhash64("item"), F.lit(groups)) == group).toLocalIterator():
            wanted.setdefault(row.item, set()).update(vocabulary.setdefault(w, len(vocabulary)) for w in words((row.body or "").encode()))
        index = materialize(_count_words(bodies, spark.sparkContext.broadcast(vocabulary)), "words")
        n_docs, n_words = index.agg(F.count("*"), F.sum("n")).first()
        weights = np.zeros(max(len(vocabulary), 1), np.int64)
        having = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).toArrow()
        n = having["n"].to_numpy()
        weights[having["term"].to_numpy()] = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * n + 1))).astype(np.int64)
        sent = [spark.sparkContext.broadcast(x) for x in ([(item, sorted(terms)) for item, terms in wanted.items()], weights)]
        # Few bytes but much work, so the index is dealt out to all tasks.
        best = _search(index.where(F.size("terms") > 0).repartition(tasks), *sent, n_docs, n_words or 1, top, item_type)
        found.append(materialize(best, "best"))
    best = found[0]
    for more in found[1:]:
        best = best.union(more)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id")))
    return best.withColumn("rank", rank).where(F.col("rank") <= top).select(F.col("item").alias(query_id), "rank", F.col("id").alias("doc_id"), "score")
