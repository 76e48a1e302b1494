"""Token ids of many texts from a ``tokenizers`` file, tokenizing each distinct word only once."""

from __future__ import annotations

import json
import os
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillback.llm.words import to_binary_array, to_byte_buffer

ID_TYPE = np.dtype("<u4")

_BREAK_CHARS = " \n.,"
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# The last byte but one of every white-space character beyond ASCII, in UTF-8.
_MAY_PRECEDE_SPACE_END = np.isin(np.arange(256), list(b"\x80\x81\x9a\xa0\xc2"))
_MAX_CACHE_BYTES = 20 << 20
_WORDS_PER_CALL = 4096


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one in ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


class TextEncoder:
    """Gives exactly the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never joins a space to the word before it. Its texts are therefore cut
    there, and a bounded number of words is remembered. Other tokenizers get the texts whole.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_per_word_encoding(
            json.loads(self._tokenizer.to_str())
        )
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's ids start and end."""
        data, bounds = to_byte_buffer(texts)
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[bounds] = True
        if self._by_word:
            is_cut[_word_starts(data)] = True
        cuts = np.flatnonzero(is_cut)
        coded = to_binary_array(data, cuts).dictionary_encode()
        ids, word_bounds = to_byte_buffer(
            self._look_up(coded.dictionary).take(coded.indices)
        )
        return (
            ids.view(ID_TYPE),
            word_bounds[np.searchsorted(cuts, bounds)] // ID_TYPE.itemsize,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words. In Arrow arrays they take a quarter of the room of a dict."""
        places = pc.index_in(self._known_words, value_set=words)
        known = places.drop_null().to_numpy()
        new = np.delete(np.arange(len(words)), known)
        calls = np.array_split(new, len(new) // _WORDS_PER_CALL + 1)
        new_ids = pa.concat_arrays([self._tokenize(words.take(some)) for some in calls])
        found = pa.concat_arrays([self._known_ids.filter(places.is_valid()), new_ids])
        if (
            self._known_words.nbytes + self._known_ids.nbytes + new_ids.nbytes
            < _MAX_CACHE_BYTES
        ):
            self._known_words = pa.concat_arrays([self._known_words, words.take(new)])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return found.take(np.argsort(np.concatenate([known, new])))

    def _tokenize(self, words: pa.Array) -> pa.Array:
        # A task has one core. The library would otherwise start a thread for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        texts = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        lists = [
            e.ids
            for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
        ids = np.fromiter(chain.from_iterable(lists), ID_TYPE)
        return to_binary_array(
            ids.view(np.uint8), np.cumsum([0, *map(len, lists)]) * ID_TYPE.itemsize
        )


def _supports_per_word_encoding(config: dict) -> bool:
    splitter = config["pre_tokenizer"] or {}
    return (
        splitter.get("type") == "ByteLevel"
        and splitter["use_regex"]
        and not splitter["add_prefix_space"]
        and config["normalizer"] is None
        and not config["model"].get("dropout")
        and not any(
            set(token["content"]) & set(_BREAK_CHARS)
            or token["lstrip"]
            or token["rstrip"]
            for token in config["added_tokens"]
        )
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Places where the byte-level split pattern ends a token whatever lies further off.

    They are: before a space or line break that surely follows no other white space, after such a
    line break if a letter comes next, and between a letter and a full stop or comma.
    """
    marks = np.flatnonzero(data[2:-1] <= max(_BREAK_CHARS.encode())) + 2
    before = data[marks - 1]
    mark = data[marks]
    after = data[marks + 1]
    doubtful = (before >= 0x80) & _MAY_PRECEDE_SPACE_END[data[marks - 2]]
    ends_word = (before > ord(" ")) & ~doubtful
    line_break = ends_word & (mark == ord("\n"))
    punctuation = _IS_LETTER[before] & ((mark == ord(".")) | (mark == ord(",")))
    cut_before = line_break | punctuation | ends_word & (mark == ord(" "))
    return np.concatenate(
        [marks[cut_before], marks[line_break & _IS_LETTER[after]] + 1]
    )
