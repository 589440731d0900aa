import random
import re

import numpy as np
from pyspark.sql import functions as F

from devicecensus.llm import packing, tokens
from devicecensus.llm.packing import best_fit, pack_tokens
from devicecensus.llm.tokens import END_OF_DOCUMENT, count_documents, encode, encoding, rank_file, read_token_files


def test_count_documents_across_blocks(spark, tmp_path, monkeypatch):
    rng = random.Random(3)
    monkeypatch.setattr(tokens, "TOKENS_PER_BLOCK", 7)
    want = set()
    for name in range(6):
        ids, at = [], 0
        sizes = [rng.choice([0, 1, 3, 6, 7, 30]) for _ in range(rng.randint(0, 9))]
        for number, size in enumerate(sizes):
            want.add((f"{name}.bin", number, len(ids), size))
            ids += [rng.randrange(50_000) for _ in range(size)] + [END_OF_DOCUMENT]
        if name % 2 and (not sizes or sizes[-1]):
            want.add((f"{name}.bin", len(sizes), len(ids), 4))
            ids += [1, 2, 3, 4]
        (tmp_path / f"{name}.bin").write_bytes(np.array(ids, "<u2").tobytes())
    got = count_documents(read_token_files(spark, str(tmp_path))).withColumn(
        "file", F.element_at(F.split("file", "/"), -1)).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert count_documents(spark.createDataFrame([], "file string, block int, tokens binary")).collect() == []
    null = spark.createDataFrame([("a", 0, None), ("a", 1, b"\1\0")], "file string, block int, tokens binary")
    assert [tuple(r) for r in count_documents(null).collect()] == [("a", 0, 0, 1)]


def test_token_file_above_two_gigabytes(spark, tmp_path):
    folder = tmp_path / "a b%20c"
    folder.mkdir()
    length, mark = 3 << 30, np.array([END_OF_DOCUMENT], "<u2").tobytes()
    with open(folder / "large.bin", "wb") as file:  # made up, and a sparse file: it takes next to no disk
        for place in (10, length - 6):
            file.seek(place)
            file.write(mark)
        file.truncate(length)
    got = count_documents(read_token_files(spark, str(folder))).select("document", "start", "n_tokens").collect()
    n = length // 2
    assert sorted(map(tuple, got)) == [(0, 0, 5), (1, 6, n - 9), (2, n - 2, 2)]


def test_best_fit_agrees_with_a_plain_search():
    rng = random.Random(5)
    for capacity in (1, 7, 16, 100):
        for _ in range(20):
            sizes = [rng.randint(1, capacity) for _ in range(rng.randint(0, 60))]
            free, want = [], []
            for size in sorted(sizes, reverse=True):
                fitting = [room for room in free if room >= size]
                if fitting:
                    free[free.index(min(fitting))] -= size
                else:
                    free.append(capacity - size)
            place = best_fit(sizes, capacity)
            used = [0] * len(free)
            for size, row in zip(sizes, place):
                used[row] += size
            assert sorted(capacity - u for u in used) == sorted(free) and max(used, default=0) <= capacity


def test_packed_rows_give_back_every_text(spark, monkeypatch):
    rng = random.Random(7)
    monkeypatch.setattr(packing, "TOKENS_AT_ONCE", 2_000)
    texts = [None, "", " ", "a", "word " * 60_000, "x" * 300_000, " " * 300_000, "日本 😀\n\n", "a"]
    texts += [" ".join(rng.choices(["the", "of", "Token", "é", "\n"], k=rng.randint(1, 300))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {}
    rows = pack_tokens(docs, row_tokens=256).collect()
    assert len({r["row"] for r in rows}) == len(rows)
    for row in rows:
        ids, positions = (np.frombuffer(row[n], "<u2") for n in ("token_ids", "positions"))
        ends = row["segment_ends"]
        assert len(ids) == len(positions) == 256 and ends[0] == 0
        assert (ids[ends[-1]:] == END_OF_DOCUMENT).all()
        for doc, offset, a, b in zip(row["ids"], row["offsets"], ends, ends[1:]):
            assert positions[a:b].tolist() == list(range(b - a))
            found.setdefault(doc, {})[offset] = ids[a:b].tolist()
    tokenizer = encoding(rank_file())
    for doc, text in enumerate(texts):
        ids = [i for _, part in sorted(found[doc].items()) for i in part]
        assert ids[-1] == END_OF_DOCUMENT and ids[:-1] == encode(text, tokenizer).tolist()
        assert tokenizer.decode(ids[:-1]) == (text or "")
    assert pack_tokens(docs.limit(0)).collect() == []


def test_long_texts_are_encoded_whole():
    tokenizer = encoding(rank_file())
    rng = random.Random(6)
    text = "".join(rng.choice(["extraordinary", " word", "\n", "é", "12345", "  "]) for _ in range(80_000))
    assert len(text) > 300_000
    assert encode(text, tokenizer).tolist() == tokenizer.encode_ordinary(text)
    assert len(encode("a" * 1_000_000, tokenizer)) == 250_000


def test_long_white_space_is_cut_where_words_end(monkeypatch):
    tokenizer = encoding(rank_file())
    assert len(encode(" " * 2_000_000 + "x", tokenizer)) == 2_000_000  # the pattern alone would exhaust the stack
    monkeypatch.setattr(tokens, "_LONG_BLANKS", re.compile(r"[^\S\x1c-\x1f]{5,}"))
    rng = random.Random(7)
    for _ in range(3000):
        text = "".join(rng.choices([" ", "   ", "\n", "\n\n\n", "\t", "\x1c", "\x85", "a", "1", "!", "'s"], k=12))
        assert encode(text, tokenizer).tolist() == tokenizer.encode_ordinary(text), repr(text)
