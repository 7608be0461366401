"""Exact token counts of every prefix of a text, for byte-level byte-pair tokenizers.

The tokens of a prefix end in exactly one token that its predecessors allow, so
its count is one more than that of a shorter prefix. This recurrence runs once
for each distinct word; the counts of all prefixes of a text are put together
from its words and stored. Questions about truncation and budgets then read the
stored counts, and no text is encoded again.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from itemtrail.llm.storage import text_slices, with_columns



def _cuts(letter: str, number: str, space: str) -> str:
    """How the tokenizer cuts a text into words before it merges bytes, with the insides of three character classes."""
    return (
        f" ?[{letter}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[{number}]+| ?[^{letter}{number}{space}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


WORD_CUTS = _cuts(r"\p{L}", r"\p{N}", r"\p{White_Space}")
_WORDS = regex.compile(WORD_CUTS)
#: Up to U+024F, and in general punctuation, the classes are short enough to name, which is faster.
_PLAIN = re.compile("[\0-\u024f\u2000-\u206f]*")
_PLAIN_WORDS = re.compile(_cuts(
    "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f", "0-9\xb2\xb3\xb9\xbc-\xbe",
    "\t-\r \x85\xa0\u2000-\u200a\u2028\u2029\u202f\u205f",
))
#: The white space of Unicode, as the inside of a character class.
BLANKS = "\\t-\\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LATE = ("'re", "'ve", "'ll")
#: Bytes of text counted at once; arrays of more come fresh from the system each time, which is slow.
_TOGETHER = 1 << 20
_KEPT_WORDS = 50_000
#: Words of at most this many bytes are counted side by side, and tokens of at most 8 bytes are found by number there.
_SHORT = 48
_SLOTS = 22


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PrefixCounter:
    """Counts the tokens of all prefixes of words and texts with a ``tokenizers`` file, given as its JSON text."""

    def __init__(self, tokenizer_json: str):
        rules = json.loads(tokenizer_json)
        before = rules["pre_tokenizer"] or {}
        if rules["normalizer"] or before.get("type") != "ByteLevel" or before["add_prefix_space"] or not before["use_regex"]:
            raise ValueError("not a plain byte-level tokenizer")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in rules["added_tokens"]):
            raise ValueError("added tokens that reach beyond their own text are not supported")
        added = sorted((t["content"] for t in rules["added_tokens"]), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, added))) if added else None
        byte = byte_letters()
        names = {t: bytes(byte[c] for c in t) for t in rules["model"]["vocab"] if all(c in byte for c in t) and t not in added}
        self.merge: dict[tuple[bytes, bytes], int] = {}
        self.halves: dict[bytes, tuple[bytes, bytes, int]] = {}
        for rank, pair in enumerate(rules["model"]["merges"]):
            a, b = (names[t] for t in (pair.split(" ") if isinstance(pair, str) else pair))
            self.merge[a, b] = rank
            self.halves.setdefault(a + b, (a, b, rank))
        self.apart: dict[tuple[bytes, bytes], bool] = {}
        # Tokens that their own bytes never merge into do not occur.
        self.tokens = {t for t in names.values() if len(t) == 1} | {
            t for t, (a, b, rank) in self.halves.items() if self._stay_apart(a, b, rank)
        }
        lengths: dict[bytes, set[int]] = {}
        for t in self.tokens:
            lengths.setdefault(t[-2:], set()).add(len(t))
        self.lengths = {end: sorted(n) for end, n in lengths.items()}
        self.words: dict[str, bytes] = {}
        # Tokens of each length as sorted numbers, and pairs that were judged already.
        self.names = sorted(self.tokens, key=lambda t: (len(t), t))
        size = np.array([len(t) for t in self.names])
        self.numbers = [np.array([int.from_bytes(t) for t in self.names if len(t) == n], np.uint64) for n in range(9)]
        self.first = np.searchsorted(size, np.arange(9))
        self.pairs, self.fits = np.full(1 << _SLOTS, -1, np.int64), np.zeros(1 << _SLOTS, bool)

    def _stay_apart(self, a: bytes, b: bytes, before: int | None = None) -> bool:
        """Whether no merge of a rank under ``before`` crosses from token ``a`` to the next token ``b``.

        Undoes the later merge first. Two parts that met can only have stayed
        apart if something else took one of them earlier than their own merge.
        """
        never = len(self.merge)
        left_until = right_until = never if before is None else before
        while True:
            rank = self.merge.get((a, b))
            if rank is not None and rank < left_until and rank <= right_until and rank != before:
                return False
            left, right = self.halves.get(a), self.halves.get(b)
            if left is None and right is None:
                return True
            if right is None or (left is not None and left[2] > right[2]):
                a, left_until = left[1], left[2]
            else:
                b, right_until = right[0], right[2]

    def word(self, word: str) -> bytes:
        """The token counts of the word's prefixes, from one character on, as 32-bit integers."""
        known = self.words.get(word)
        if known is not None:
            return known
        data = word.encode()
        count, last = [0] * (len(data) + 1), [b""] * (len(data) + 1)
        tokens, apart, lengths = self.tokens, self.apart, self.lengths
        for i in range(1, len(data) + 1):
            for n in (1, *lengths.get(data[max(i - 2, 0) : i], ())):
                token, near = data[i - n : i], last[i - n] if n <= i else None
                if near is None or len(token) != n or token not in tokens:
                    continue
                if near:
                    fits = apart.get((near, token))
                    if fits is None:
                        fits = apart[near, token] = self._stay_apart(near, token)
                    if not fits:
                        continue
                count[i], last[i] = count[i - n] + 1, token
                break
        ends = [i for i in range(1, len(data) + 1) if i == len(data) or data[i] & 0xC0 != 0x80]
        counts = array("i", [count[i] for i in ends])
        if word in _LATE:
            counts[1] = 2  # the apostrophe is a word of its own until the contraction is complete
        if len(self.words) >= _KEPT_WORDS:
            self.words.clear()
            apart.clear()
        self.words[word] = found = counts.tobytes()
        return found

    def _all_apart(self, near: np.ndarray, token: np.ndarray) -> np.ndarray:
        """``_stay_apart`` for many pairs, given as places in ``names``; -1 stands for the word's beginning."""
        pair = near * len(self.names) + token
        slot = ((pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOTS)).astype(np.int64)
        new = self.pairs[slot] != pair
        if new.any():
            known = {}
            for p, s in set(zip(pair[new].tolist(), slot[new].tolist())):
                a, b = divmod(p, len(self.names))
                known[p] = self.fits[s] = a < 0 or self._stay_apart(self.names[a], self.names[b])
                self.pairs[s] = p
            fits = self.fits[slot]
            fits[new] = [known[p] for p in pair[new].tolist()]
            late = self.pairs[slot] != pair  # slots that a new pair took over just now
            late &= ~new
            for i in np.flatnonzero(late).tolist():
                a, b = divmod(int(pair[i]), len(self.names))
                fits[i] = a < 0 or self._stay_apart(self.names[a], self.names[b])
            return fits
        return self.fits[slot]

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The counts of all words' prefixes, one per character, and the words' bounds among them."""
        offsets = np.frombuffer(words.buffers()[1], np.int32)[: len(words) + 1].astype(np.int64)
        data = np.frombuffer(words.buffers()[2], np.uint8)[: offsets[-1]]
        start, length = offsets[:-1], np.diff(offsets)
        # Places between bytes: one more than bytes for each word.
        base = start + np.arange(len(words))
        count, last = np.zeros(len(data) + len(words), np.int32), np.full(len(data) + len(words), -1, np.int64)
        slow = length > _SHORT
        order = np.argsort(-length, kind="stable")
        order = order[~slow[order]]
        for i in range(1, _SHORT + 1):
            order = order[: np.searchsorted(-length[order], -i, "right")]
            order = order[~slow[order]]
            if not len(order):
                break
            left, number = order, np.zeros(len(order), np.uint64)
            for n in range(1, min(i, 8) + 1):
                number = number | (data[start[left] + i - n].astype(np.uint64) << np.uint64(8 * (n - 1)))
                tokens = self.numbers[n]
                at = np.searchsorted(tokens, number)
                found = tokens[np.minimum(at, len(tokens) - 1)] == number if len(tokens) else np.zeros(len(left), bool)
                place = base[left] + i
                near = last[place - n]
                hit = np.flatnonzero(found)
                hit = hit[self._all_apart(near[hit], self.first[n] + at[hit])]
                last[place[hit]], count[place[hit]] = self.first[n] + at[hit], count[place[hit] - n] + 1
                rest = np.ones(len(left), bool)
                rest[hit] = False
                left, number = left[rest], number[rest]
                if not len(left):
                    break
            slow[left] = True  # their last token is a long one
        # A count is kept for the end of each character, not for places inside one or before a word.
        ends = np.ones(len(count), bool)
        inner = np.flatnonzero((data & 0xC0) == 0x80)
        ends[inner + np.searchsorted(start, inner, "right") - 1] = False
        ends[base] = False
        size = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        stop = np.cumsum(size)
        counts = count[ends]
        for w in np.flatnonzero(slow | pc.is_in(words, pa.array(_LATE)).to_numpy(zero_copy_only=False)).tolist():
            counts[stop[w] - size[w] : stop[w]] = np.frombuffer(self.word(words[w].as_py()), np.int32)
        return counts, np.append(0, stop)

    def _plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Counts of all texts' prefixes, one per character, and the texts' bounds among them."""
        words, held = [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            found = (_PLAIN_WORDS if _PLAIN.fullmatch(text) else _WORDS).findall(text)
            held[i] = len(found)
            words += found
        if not words:
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        coded = pa.array(words, pa.string()).dictionary_encode()
        counts, inner = self._words(coded.dictionary)
        code = coded.indices.to_numpy()
        length, tokens = np.diff(inner).astype(np.int32)[code], counts[inner[1:] - 1][code]
        # What each word adds to begins anew with each text.
        sums, ends = np.append(0, np.cumsum(tokens, dtype=np.int64)), np.append(0, np.cumsum(held))
        before = (sums[:-1] - np.repeat(sums[ends[:-1]], held)).astype(np.int32)
        stops = np.cumsum(length, dtype=np.int64)
        shift = (inner[:-1][code] - (stops - length)).astype(np.int32)
        out = counts[np.repeat(shift, length) + np.arange(stops[-1], dtype=np.int32)] + np.repeat(before, length)
        # White space before a word is cut before its last character, but is one word where the prefix ends with it.
        blank, opens = (
            pc.match_substring_regex(coded.dictionary, form).to_numpy(zero_copy_only=False)
            for form in (f"^[{BLANKS}]+$", f"^[{BLANKS}]")
        )
        joined = blank[code[:-1]] & opens[code[1:]]
        joined[ends[1:-1][(ends[1:-1] > 0) & (ends[1:-1] < len(code))] - 1] = False
        for i in np.flatnonzero(joined).tolist():
            out[stops[i]] = before[i] + int.from_bytes(self.word(words[i] + words[i + 1][0])[-4:], "little")
        return out, np.append(0, stops)[ends]

    def texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As above, where the text of an added token counts as one token once it is complete."""
        if self.added is None or not any(map(self.added.search, texts)):
            return self._plain(texts)
        counts = []
        for text in texts:
            done, at, pieces = 0, 0, []
            for special in self.added.finditer(text):
                found = self._plain([text[at : special.end()]])[0]
                before = special.start() - at
                found[-1] = (found[before - 1] if before else 0) + 1
                pieces.append(found + done)
                done, at = pieces[-1][-1], special.end()
            counts.append(np.concatenate([*pieces, self._plain([text[at:]])[0] + done]))
        return np.concatenate(counts), np.append(0, np.cumsum([len(c) for c in counts]))


def prefix_counts(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` but ``text``, with ``n_tokens`` and ``token_steps`` (columns of those names are replaced).

    ``token_steps`` holds, as 16-bit integers, how the count changes with each character:
    the sum of the first n is the exact number of tokens of the first n characters.
    Null and empty texts have no tokens. Texts of added tokens count as these, and no others are added.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())  # one tokenizer file
    docs = docs.drop("n_tokens", "token_steps")
    kept = [c for c in docs.columns if c != text]
    column = docs.columns.index(text)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(vocabulary.value)
        for whole in batches:
            for batch in text_slices(whole, column, _TOGETHER):
                counts, bounds = counter.texts(pc.fill_null(batch.column(column), "").to_pylist())
                total = np.append(0, counts)[bounds[1:]] * (np.diff(bounds) > 0)
                steps = np.diff(counts, prepend=0).astype("<i2")
                filled = np.flatnonzero(np.diff(bounds))
                steps[bounds[filled]] = counts[bounds[filled]]
                held = pa.BinaryArray.from_buffers(
                    pa.large_binary(), len(batch), [None, pa.py_buffer(bounds * 2), pa.py_buffer(steps)]
                ).cast(pa.binary())
                others = [c for i, c in enumerate(batch.columns) if i != column]
                yield pa.RecordBatch.from_arrays([*others, pa.array(total.astype(np.int64)), held], [*kept, "n_tokens", "token_steps"])

    return docs.mapInArrow(scan, with_columns(docs.select(*kept), n_tokens="long", token_steps="binary"))


def _from_steps(counted: DataFrame, name: str, answer: Callable) -> DataFrame:
    counted = counted.drop(name)
    column = counted.columns.index("token_steps")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = (np.frombuffer(s.as_buffer(), "<i2") for s in batch.column(column))
            found = pa.array([answer(s, i, batch) for i, s in enumerate(steps)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, name])

    return counted.mapInArrow(scan, with_columns(counted, **{name: "long"}))


def longest_within(counted: DataFrame, budget: int, name: str = "fit_chars") -> DataFrame:
    """``counted``, from ``prefix_counts``, with the characters of each text's longest prefix of at most ``budget`` tokens."""

    def answer(steps: np.ndarray, i: int, batch: pa.RecordBatch) -> int:
        if steps.sum(dtype=np.int64) <= budget:
            return len(steps)
        return int(np.flatnonzero(np.append(0, np.cumsum(steps, dtype=np.int32)) <= budget)[-1])

    return _from_steps(counted, name, answer)


def tokens_before(counted: DataFrame, chars: str, name: str = "tokens_before") -> DataFrame:
    """``counted``, from ``prefix_counts``, with the tokens of each text's first ``chars`` characters (a column; null gives null)."""
    place = counted.drop(name).columns.index(chars)

    def answer(steps: np.ndarray, i: int, batch: pa.RecordBatch) -> int | None:
        at = batch.column(place)[i].as_py()
        return None if at is None else int(steps[: max(at, 0)].sum(dtype=np.int64))

    return _from_steps(counted, name, answer)
