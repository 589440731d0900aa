"""Which tokens of two vocabularies stand for the same stretches of text, and how often.

Both tokenizers cut the same bytes.  Wherever both cut, a group ends, so a group
is the smallest stretch that both spell out in whole tokens.  Every token of one
vocabulary in a group is linked to every token of the other.

Most groups hold one token of each vocabulary, with the same bytes.  These pairs
are known beforehand: a table gives the equal token for each id.  Their documents
are counted in vectors as long as the vocabulary, one for each task.  Only the
other pairs are counted by shuffling them.  The counts go back to the documents in
the same way: a bounded number of frequent pairs is sent to all tasks, and each of
the rest is rare enough for a join by pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicecensus.llm.arrow import map_batches
from devicecensus.llm.sentence_pieces import default_model
from devicecensus.llm.tokens import encode, encoding, rank_file
from devicecensus.session import written

# Most pairs whose counts are sent to every task (4 MB).
FREQUENT_PAIRS = 1 << 18
_CHARS_AT_ONCE = 2_000_000


class TokenPair:
    """A byte-level vocabulary A and a SentencePiece vocabulary B over the same texts."""

    def __init__(self, ranks: bytes, model: bytes):
        self.a = encoding(ranks)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.n_a, self.n_b = self.a.n_vocab, self.b.get_piece_size()
        text_a = [self.a.decode_single_token_bytes(i) for i in range(self.n_a)]
        self.text_b = [bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                       for i, piece in enumerate(map(self.b.id_to_piece, range(self.n_b)))]
        equal = {text: i for i, text in enumerate(self.text_b) if self.b.is_byte(i)}
        equal |= {text: i for i, text in enumerate(self.text_b) if not (
            self.b.is_byte(i) or self.b.is_control(i) or self.b.is_unknown(i))}
        #: The id in B with the same bytes, or -1, for each id in A.
        self.same = np.array([equal.get(text, -1) for text in text_a], np.int64)
        self.size_a = np.array([len(text) for text in text_a], np.int64)
        self.size_b = np.array([len(text) for text in self.text_b], np.int64)
        # How a token is written in a list of groups: inside its part, and as its last one.
        self.written_a = np.array([b"%d%s" % (i, end) for end in (b",", b"|") for i in range(self.n_a)], object)
        self.written_b = np.array([b"%d%s" % (i, end) for end in (b",", b";") for i in range(self.n_b)], object)

    def encode(self, texts: Sequence[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both vocabularies; none where B can't spell the text exactly."""
        none = np.empty(0, np.int64)
        ids_a, ids_b = [], []
        for text, ids in zip(texts, self.b.encode(list(texts), num_threads=1)):
            exact = bool(text) and b"".join(map(self.text_b.__getitem__, ids)) == b" " + text.encode()
            ids_a.append(encode(" " + text, self.a) if exact else none)
            ids_b.append(np.array(ids, np.int64) if exact else none)
        return ids_a, ids_b

    def align(self, texts: Sequence[str]) -> dict[str, object]:
        """Columns with the groups and links of each text."""
        lists_a, lists_b = self.encode(texts)
        docs = np.arange(len(texts))
        n_a, n_b = (np.array([len(ids) for ids in lists]) for lists in (lists_a, lists_b))
        # The texts are aligned as one: both vocabularies cut where a text ends.
        a, b = (np.concatenate(lists).astype(np.int64) for lists in (lists_a, lists_b))
        end_a, end_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        cut_a, cut_b = (np.zeros(end_a[-1] + 1 if len(a) else 1, bool) for _ in range(2))
        cut_a[end_a], cut_b[end_b] = True, True
        last_a, last_b = cut_b[end_a], cut_a[end_b]
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        many_a, many_b = np.bincount(group_a), np.bincount(group_b)
        doc = np.repeat(docs, n_a)[last_a]  # of each group

        # Groups in writing: A's tokens, then B's, group by group.
        out = np.empty(len(a) + len(b), object)
        before_a, before_b = np.cumsum(many_a), np.cumsum(many_b) - many_b
        out[np.arange(len(a)) + before_b[group_a]] = self.written_a[a + self.n_a * last_a]
        out[np.arange(len(b)) + before_a[group_b]] = self.written_b[b + self.n_b * last_b]
        ends = np.cumsum(n_a + n_b).tolist()
        digests = [hashlib.sha256(b"".join(out[start:end].tolist())[:-1]).hexdigest() if end > start else ""
                   for start, end in zip([0, *ends], ends)]

        one = (many_a == 1) & (many_b == 1)
        first_a, first_b = a[np.cumsum(many_a) - many_a], b[np.cumsum(many_b) - many_b]
        one &= self.same[first_a] == first_b
        pair_doc, pair_a, pair_b, times = self._pairs(a, b, group_a, group_b, ~one, doc)
        plain = self.same[pair_a] == pair_b  # equal tokens can also meet in a larger group
        same = _summed(np.concatenate([doc[one] * self.n_a + first_a[one], (pair_doc * self.n_a + pair_a)[plain]]),
                       np.concatenate([np.ones(one.sum(), np.int64), times[plain]]))
        other = _summed(((pair_doc * self.n_a + pair_a) * self.n_b + pair_b)[~plain], times[~plain])
        columns = {"n_a": n_a, "n_b": n_b, "n_groups": np.bincount(doc, minlength=len(docs)),
                   "n_links": np.bincount(doc, many_a * many_b, len(docs)).astype(np.int64), "groups_sha256": digests}
        for name, (key, count), size in (("same", same, self.n_a), ("pair", other, self.n_a * self.n_b)):
            offsets = pa.array(np.searchsorted(key, np.arange(len(docs) + 1) * size), pa.int32())
            columns[name] = pa.ListArray.from_arrays(offsets, pa.array(key % size))
            columns[f"{name}_times"] = pa.ListArray.from_arrays(offsets, pa.array(count))
        return columns

    def _pairs(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, wanted: np.ndarray,
               doc: np.ndarray) -> tuple[np.ndarray, ...]:
        """(document, id in A, id in B, links) for each different pair of ids in each wanted group."""
        keep_a, keep_b = wanted[group_a], wanted[group_b]
        key_a, times_a = np.unique(group_a[keep_a] * self.n_a + a[keep_a], return_counts=True)
        key_b, times_b = np.unique(group_b[keep_b] * self.n_b + b[keep_b], return_counts=True)
        of_a, many = key_a // self.n_a, np.bincount(key_b // self.n_b, minlength=len(wanted))
        left = np.repeat(np.arange(len(key_a)), many[of_a])
        right = (np.cumsum(many) - many)[of_a] - (np.cumsum(many[of_a]) - many[of_a])
        right = right[left] + np.arange(len(left))
        return doc[of_a][left], (key_a % self.n_a)[left], (key_b % self.n_b)[right], times_a[left] * times_b[right]


def _summed(key: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, with the sum of their times."""
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    return key[first], np.add.reduceat(times[order], first) if len(first) else times[:0]


@lru_cache(maxsize=2)
def _token_pair(ranks: bytes, model: bytes) -> TokenPair:
    return TokenPair(ranks, model)


def _lists(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """A column of lists as (row of each value, value)."""
    column = batch.column(name)
    return np.repeat(np.arange(len(column)), column.value_lengths().to_numpy()), column.flatten().to_numpy()


def _aligned(docs: DataFrame, id_column: str, text_column: str, ranks: bytes, model: bytes) -> DataFrame:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, object]]:
        tokens = _token_pair(ranks, model)
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            size = np.cumsum([len(text) for text in texts])
            first = 0
            while first < len(texts):
                done = size[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(size, done + _CHARS_AT_ONCE, "right")))
                yield tokens.align(texts[first:last]) | {
                    "row": np.arange(row, row + last - first), "id": batch.column(0).slice(first, last - first)}
                row += last - first
                first = last

    kind = docs.schema[id_column].dataType.simpleString()
    return map_batches(docs.select(id_column, text_column), f"""row long, id {kind}, n_a long, n_b long, n_groups long,
        n_links long, groups_sha256 string, same array<int>, same_times array<int>, pair array<long>,
        pair_times array<int>""", task)


def _document_counts(aligned: DataFrame, n_a: int, n_b: int, same: np.ndarray) -> DataFrame:
    """(a, pair, plain, docs): in how many documents each pair of ids is linked."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, object]]:
        vector = np.zeros(n_a, np.int64)
        for batch in batches:
            vector += np.bincount(_lists(batch, "same")[1], minlength=n_a)
            pair, docs = np.unique(_lists(batch, "pair")[1], return_counts=True)
            yield {"a": pair // n_b, "pair": pair, "plain": np.zeros(len(pair), bool), "docs": docs}
        a = np.flatnonzero(vector)
        yield {"a": a, "pair": a * n_b + same[a], "plain": np.ones(len(a), bool), "docs": vector[a]}

    counted = map_batches(aligned.select("same", "pair"), "a int, pair long, plain boolean, docs long", task)
    return counted.groupBy("a", "pair", "plain").agg(F.sum("docs").alias("docs"))


def align_tokenizers(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", ranks: str | None = None,
                     model: str | None = None, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """How two tokenizers cut each document, and how usual its links are in all documents.

    Vocabulary A (a rank file) encodes the text behind a space, B (a
    SentencePiece model) the text, to which it adds that space itself.  A pair's
    count is the number of documents in which it is linked.  Returned for each
    row: the id; the tokens ``n_a`` and ``n_b``; ``n_groups``; ``n_links``;
    ``n_best``, the links to the id that A's token is linked to in most documents,
    ties included; ``count_sum``, the sum of the links' counts; and
    ``groups_sha256``, a digest of all groups (``a1,a2|b1;a3|b2,b3``).

    Texts that are NULL, empty or that B can't spell exactly have zeros and an
    empty digest.  Repeated rows count as documents of their own, also with the
    same id.  Other columns are ignored.  An empty table gives an empty result.
    """
    contents = rank_file(ranks)
    with open(model or default_model(), "rb") as file:
        pieces = file.read()
    tokens = _token_pair(contents, pieces)
    n_a, n_b, same = tokens.n_a, tokens.n_b, tokens.same
    aligned = written(_aligned(docs, id_column, text_column, contents, pieces), "token-groups")
    links = written(_document_counts(aligned, n_a, n_b, same), "token-links")

    # At most ``frequent_pairs`` pairs can each have this share of all counts.
    total = links.filter("NOT plain").agg(F.sum("docs")).first()[0] or 0
    enough = -(-total // frequent_pairs)
    frequent = F.col("docs") >= enough
    top = links.groupBy("a").agg(F.max("docs").alias("most"))
    known = links.filter(F.col("plain") | frequent).select("a", "pair", "plain", "docs").toArrow()
    best, plain_docs = np.zeros(n_a, np.int64), np.zeros(n_a, np.int64)
    for a, most in zip(*(column.to_numpy() for column in top.toArrow().columns)):
        best[a] = most
    plain = known["plain"].to_numpy()
    plain_docs[known["a"].to_numpy()[plain]] = known["docs"].to_numpy()[plain]
    pairs, pair_docs = known["pair"].to_numpy()[~plain], known["docs"].to_numpy()[~plain]
    order = np.argsort(pairs)
    pairs, pair_docs = np.append(pairs[order], -1), np.append(pair_docs[order], 0)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, object]]:
        for batch in batches:
            (row, a), (_, times) = _lists(batch, "same"), _lists(batch, "same_times")
            row_2, pair = _lists(batch, "pair")
            times_2 = _lists(batch, "pair_times")[1]
            at = np.searchsorted(pairs[:-1], pair)
            found = pairs[at] == pair
            rows = np.concatenate([row, row_2[found]])
            times = np.concatenate([times, times_2[found]]).astype(np.int64)
            docs = np.concatenate([plain_docs[a], pair_docs[at[found]]])
            top = np.concatenate([best[a], best[pair[found] // n_b]])
            count_sum, n_best = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            np.add.at(count_sum, rows, times * docs)
            np.add.at(n_best, rows, times * (docs == top))
            offsets = pa.array(np.searchsorted(row_2[~found], np.arange(len(batch) + 1)), pa.int32())
            yield {name: batch.column(name) for name in kept} | {
                "count_sum": count_sum, "n_best": n_best,
                "rare": pa.ListArray.from_arrays(offsets, pa.array(pair[~found])),
                "rare_times": pa.ListArray.from_arrays(offsets, pa.array(times_2[~found]))}

    kept = ["row", "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    lists = ["same", "same_times", "pair", "pair_times"]
    schema = ", ".join(f"{name} {aligned.schema[name].dataType.simpleString()}" for name in kept)
    scored = map_batches(aligned.select(*kept, *lists), f"""{schema}, count_sum long, n_best long,
        rare array<long>, rare_times array<int>""", task)
    rare_links = scored.select("row", F.explode(F.arrays_zip("rare", "rare_times")).alias("link")).select(
        "row", F.col("link.rare").alias("pair"), F.col("link.rare_times").alias("times"))
    rare_counts = links.filter(~F.col("plain") & ~frequent).join(F.broadcast(top), "a").select(
        "pair", "docs", (F.col("docs") == F.col("most")).cast("long").alias("is_best"))
    rest = rare_links.join(rare_counts, "pair").groupBy("row").agg(
        F.sum(F.col("times") * F.col("docs")).alias("more"), F.sum(F.col("times") * F.col("is_best")).alias("more_best"))
    return scored.join(rest, "row", "left").select(
        F.col("id").alias(id_column), "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups_sha256")
