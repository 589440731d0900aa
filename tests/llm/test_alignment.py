"""Groups and link counts of two tokenizers against a plain version over all pairs of tokens."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from devicecensus.llm.alignment import align_tokenizers
from devicecensus.llm.queries import tokenizer_alignment

from ..conftest import data_dir

SCHEMA = "doc_id long, text string"
NOTHING = (0, 0, 0, 0, 0, 0, "")


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = byte_letters()

    def spelled(i: int) -> bytes:
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    documents = []
    for text in texts:
        groups = []
        if text:
            a = [(i, bytes(letters[c] for c in first.id_to_token(i)))
                 for i in first.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, spelled(i)) for i in second.encode(text)]
            if b"".join(t for _, t in a) == b"".join(t for _, t in b) == b" " + text.encode():
                while a:
                    left, right = [a.pop(0)], [b.pop(0)]
                    size, other = len(left[0][1]), len(right[0][1])
                    while size != other:
                        side, tokens = (left, a) if size < other else (right, b)
                        side.append(tokens.pop(0))
                        size, other = sum(len(t) for _, t in left), sum(len(t) for _, t in right)
                    groups.append(([i for i, _ in left], [i for i, _ in right]))
        documents.append(groups)
    links = [[(i, j) for left, right in groups for i in left for j in right] for groups in documents]
    counts = Counter(pair for some in links for pair in set(some))
    best = {}
    for (i, _), n in counts.items():
        best[i] = max(best.get(i, 0), n)
    return [(
        sum(len(left) for left, _ in groups), sum(len(right) for _, right in groups), len(groups), len(some),
        sum(counts[pair] == best[pair[0]] for pair in some), sum(counts[pair] for pair in some),
        hashlib.sha256(";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right))
                                for left, right in groups).encode()).hexdigest() if groups else "")
        for groups, some in zip(documents, links)]


# Made up: texts that the two vocabularies cut differently, or that one of them can't spell.
ODD = [None, "", " ", "  two  spaces ", "aabaab ababa babab", "▁ a lower block", "a\x00b", "<|endoftext|> </s> <0x41>",
       "漢字かな交じり文 ภาษาไทย", "🙂🙂 naïve café\r\n\r\n\tx", "a" * 3000, "\n" * 500 + "end", "ab " * 2000,
       "same text", "same text"]


def rows(df) -> list[tuple]:
    return [tuple(r)[1:] for r in df.orderBy("doc_id").collect()]


@pytest.mark.parametrize("frequent_pairs", [1 << 18, 3])
def test_odd_texts(spark, frequent_pairs):
    draw = random.Random(5)
    texts = ODD + ["".join(draw.choice(["ab", "ba", "a", "b", " ", "é", "ing", "\n"]) for _ in range(60)) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA).repartition(5)
    assert rows(align_tokenizers(docs, frequent_pairs=frequent_pairs)) == plain_alignment(texts)


def test_whole_table(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id")
    assert rows(tokenizer_alignment(spark, folder)) == plain_alignment([r.text for r in docs.collect()])


def test_empty_table_repeated_ids_and_other_columns(spark):
    assert align_tokenizers(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([(1, "one word", 7, "x"), (1, "another", 8, "y"), (None, None, 9, "z")],
                                 "doc_id long, text string, row int, pair string")
    got = sorted(tuple(r) for r in align_tokenizers(docs).select("doc_id", "n_a", "groups_sha256").fillna(-1).collect())
    assert [r[:2] for r in got] == [(-1, 0), (1, 1), (1, 2)]
