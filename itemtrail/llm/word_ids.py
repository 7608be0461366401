"""Token ids of many texts at once, for tokenizers that work word by word.

Made for byte-pair vocabularies with marked word ends whose tokenizer lower-cases,
drops white space and never joins characters across it. Each distinct word of a
batch is then encoded once, and the texts' ids are put together from the words'.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words of these characters mean the same to both encoders: printable ASCII and Latin letters.
#: The dotted capital I, whose lower case is two characters, is not among them.
_PLAIN = "^[!-~\u00a1-\u012f\u0131-\u024f]*$"
_END = "</w>"


class WordIds:
    """Encodes texts with the vocabulary of a ``tokenizers`` file, given as its JSON text.

    Words of plain characters, unless they may hold an added token, go through ``tiktoken``, which knows no word ends:
    a zero byte after the word stands for its end. All other words go
    through ``tokenizers`` itself.
    """

    def __init__(self, tokenizer_json: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        rules = json.loads(tokenizer_json)
        if rules["model"].get("end_of_word_suffix") != _END:
            raise ValueError(f"the tokenizer does not mark word ends by {_END}")
        self.split = "(" + rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + ")"
        # Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = (b for b in range(256) if b not in printable)
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {t["id"] for t in rules["added_tokens"]}
        vocabulary = {t: i for t, i in rules["model"]["vocab"].items() if i not in special}
        ranks = {
            bytes(byte[c] for c in token.removesuffix(_END)) + b"\0" * token.endswith(_END): i
            for token, i in vocabulary.items()
        }
        self.plain = tiktoken.Encoding("words", pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks, special_tokens={})
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for t, i in vocabulary.items() if t.endswith(_END)]] = True

    def words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words one after the other in some order, and for each word its start and length."""
        plain = pc.and_(pc.match_substring_regex(words, _PLAIN), pc.invert(pc.match_substring(words, "<|")))
        marked = pc.replace_substring_regex(pc.utf8_lower(words.filter(plain)), self.split, "\\1\0")
        ids = self.plain.encode_to_numpy("".join(marked.to_pylist()))
        ends = np.append(0, np.flatnonzero(self.closes[ids]) + 1)
        bounds = ends[np.append(0, np.cumsum(pc.count_substring(marked, "\0").to_numpy()))]
        where = np.zeros((len(words), 2), np.int64)
        plain = plain.to_numpy(zero_copy_only=False)
        where[plain] = np.stack([bounds[:-1], np.diff(bounds)], axis=1)
        rest = [x.ids for x in self.tokenizer.encode_batch(words.filter(pa.array(~plain)).to_pylist(), add_special_tokens=False)]
        sizes = np.array([len(x) for x in rest], np.int64)
        where[~plain] = np.stack([len(ids) + np.cumsum(sizes) - sizes, sizes], axis=1)
        return np.concatenate([ids, *rest]).astype(self.kind), where

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each closed by ``end``, and the texts' bounds among them."""
        texts = pc.fill_null(texts, "")
        lists = pc.ascii_split_whitespace(texts)
        flat, bounds = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
        coded = flat.dictionary_encode()
        ids, where = self.words(coded.dictionary)
        where = np.append(where, [[len(ids), 1]], axis=0)
        ids = np.append(ids, np.array([end], self.kind))
        words = np.insert(coded.indices.to_numpy(), bounds[1:], len(where) - 1)
        start, size = where[words].T
        stop = np.cumsum(size)
        shift = (start - (stop - size)).astype(np.int32)
        out = ids[np.repeat(shift, size) + np.arange(stop[-1] if len(stop) else 0, dtype=np.int32)]
        return out, np.append(0, stop)[bounds + np.arange(len(bounds))]
