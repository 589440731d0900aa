"""Allow and block lists for page addresses, matched by one bit-parallel automaton.

All patterns are packed side by side into the bits of a few 64-bit words (the
Shift-And scheme): one bit says "this pattern has matched so far up to here".
Reading one character of an address advances every pattern at once with a
shift, an AND and an OR, and NumPy does that for all addresses of a batch
together.  The cost follows the addresses' length, not the number of rules,
up to one more word for every 64 pattern characters.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from devicecensus.llm.arrow import map_batches, utf8

ALLOW, BLOCK = "allow", "block"

# Site rules as (host/path prefix, verdict).  A rule covers its host and all
# subdomains; the longest rule that fits an address decides.
DEFAULT_RULES = [
    ("com/", ALLOW),
    ("example.com/en/", BLOCK),
    ("www.example.com/en/", ALLOW),
    ("net/es/", BLOCK),
    ("net/fr/", BLOCK),
]

# Globs for addresses that no site rule covers: pages without running text.
# "*" stands for characters other than "/", "**" for any characters, "?" for one.
DEFAULT_BLOCK_GLOBS = [
    "**/login*", "**/signin*", "**/register*", "**/cart/**", "**/checkout/**", "**/wp-admin/**",
    "**/search/**", "**/tag/**", "**.jpg", "**.png", "**.gif", "**.zip", "**.exe",
    "ads.*/**", "*.ads.*/**", "*casino*/**", "*porn*/**",
]

_MAX_STATE_BYTES = 32 * 1024 * 1024  # of automaton state held at once per task


class GlobAutomaton:
    """Matches whole byte strings against many globs at once."""

    def __init__(self, patterns: Sequence[Sequence[int | str]]):
        """``patterns`` are token lists: bytes as integers, "?", "*" and "**"."""
        sizes = [1 + sum(not isinstance(t, str) or t == "?" for t in p) for p in patterns]
        words = max(1, -(-sum(sizes) // 64))
        self.step = np.zeros((256, words), np.uint64)
        self.stay = np.zeros((256, words), np.uint64)
        self.start = np.zeros(words, np.uint64)
        self.final: list[tuple[int, int]] = []
        bit = 0
        for tokens in patterns:
            self.start[bit // 64] |= np.uint64(1 << bit % 64)
            for token in tokens:
                if token in ("*", "**"):
                    loops = np.arange(256) if token == "**" else np.flatnonzero(np.arange(256) != ord("/"))
                    self.stay[loops, bit // 64] |= np.uint64(1 << bit % 64)
                    continue
                bit += 1
                self.step[slice(None) if token == "?" else token, bit // 64] |= np.uint64(1 << bit % 64)
            self.final.append((bit // 64, bit % 64))
            bit += 1

    @staticmethod
    def tokens(glob: str) -> list[int | str]:
        """Token list of a glob text."""
        out: list[int | str] = []
        for i, part in enumerate(glob.split("**")):
            out += ["**"] * bool(i)
            for byte in part.encode():
                out.append(chr(byte) if byte in b"*?" else byte)
        return out

    def match(self, texts: Sequence[bytes]) -> np.ndarray:
        """(text, pattern) matrix of whole-string matches."""
        rows = max(1, _MAX_STATE_BYTES // (8 * self.start.size + len(self.final)))
        parts = [self._match(texts[i:i + rows]) for i in range(0, len(texts), rows)]
        return np.concatenate(parts) if parts else np.zeros((0, len(self.final)), bool)

    def _match(self, texts: Sequence[bytes]) -> np.ndarray:
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.argsort(-lengths, kind="stable")
        data = np.frombuffer(b"".join(texts), np.uint8)
        begin = (np.cumsum(lengths) - lengths)[order]
        falling = -lengths[order]
        state = np.tile(self.start, (len(texts), 1))
        for at in range(int(lengths.max(initial=0))):
            live = int(np.searchsorted(falling, -at))  # texts longer than ``at`` come first
            now, read = state[:live], data[begin[:live] + at]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (moved & self.step[read]) | (now & self.stay[read])
        hits = np.empty((len(texts), len(self.final)), bool)
        for i, (word, bit) in enumerate(self.final):
            hits[order, i] = (state[:, word] >> np.uint64(bit)) & np.uint64(1)
        return hits

def split_url(url: bytes) -> tuple[bytes, bytes]:
    """(host, path) of an address: the host with ASCII letters lower-cased.

    The host follows the first ``://`` and ends before ``/``, ``?`` or ``#``;
    the path goes on to ``?``, ``#`` or the end.  Without ``://`` both are empty.
    """
    _, found, rest = url.partition(b"://")
    if not found:
        return b"", b""
    rest = rest.partition(b"#")[0].partition(b"?")[0]
    host, slash, path = rest.partition(b"/")
    return host.lower(), slash + path

def filter_urls(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                rules: Sequence[tuple[str, str]] = DEFAULT_RULES,
                block_globs: Sequence[str] = DEFAULT_BLOCK_GLOBS) -> DataFrame:
    """(id, host, path, rule, verdict) for every row of ``pages``.

    ``rule`` is the longest fitting site rule (the first of equals), which
    gives the verdict.  Where none fits, ``rule`` is NULL and an address is
    blocked if a glob matches its host and path, else allowed.  A NULL address,
    or one without ``://``, has an empty host and path and is allowed.  Other
    columns are not read, so their names can't clash.
    """
    ranked = sorted(rules, key=lambda rule: -len(rule[0]))
    patterns: list[list[int | str]] = []
    for text, _ in ranked:
        literal: list[int | str] = [*text.encode(), "**"]
        patterns += [literal, ["*", ord("."), *literal]]
    patterns += [GlobAutomaton.tokens(glob) for glob in block_globs]
    automaton = GlobAutomaton(patterns)
    names = np.array([text for text, _ in ranked] + [None], object)
    verdicts = np.array([verdict for _, verdict in ranked] + [None], object)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, object]]:
        for batch in batches:
            parts = [split_url(url) for url in utf8(batch.column(1))]
            hits = automaton.match([host + path for host, path in parts])
            fits = hits[:, :2 * len(ranked)].reshape(len(parts), len(ranked), 2).any(axis=2)
            first = np.where(fits.any(axis=1), fits.argmax(axis=1) if ranked else 0, len(ranked))
            by_glob = np.where(hits[:, 2 * len(ranked):].any(axis=1), BLOCK, ALLOW)
            yield {
                id_column: batch.column(0),
                "host": [host.decode(errors="replace") for host, _ in parts],
                "path": [path.decode(errors="replace") for _, path in parts],
                "rule": names[first],
                "verdict": np.where(first < len(ranked), verdicts[first], by_glob),
            }

    rows = pages.select(id_column, url_column)
    kind = rows.schema[id_column].dataType.simpleString()
    return map_batches(rows, f"`{id_column}` {kind}, host string, path string, rule string, verdict string", task)
