"""Token ids and token counts of whole texts.

A byte-level tokenizer first cuts a text into pre-tokens and then merges bytes inside
each of them. A space that stands before a visible character always starts a new
pre-token, so a text may be cut there without changing a single id. Long texts are cut
into parts at such places, and parts are encoded in slices of about equal size in bytes.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import annotated

#: Characters of a part of a long text, about.
PART = 50_000
#: A space before a character that every Unicode version counts as visible.
_BOUNDARY = re.compile(" (?=[^\\s\u180e])")
#: How a byte-level tokenizer splits text into pre-tokens.
_PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that two libraries may class differently; Latin text has none.
_RARE = re.compile("[^\x00-\u024f\u2010-\u2027\u20ac]")


def _byte_ranks(model: dict) -> dict[bytes, int] | None:
    """The vocabulary as bytes with merge ranks, if its ids are in the order of merges."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printed} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printed)}
    merges = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model.get("merges", [])]
    vocabulary = model.get("vocab", {})
    if [vocabulary.get(m) for m in merges] != list(range(256, 256 + len(merges))):
        return None
    return {bytes(letters[c] for c in token): k for token, k in vocabulary.items() if k < 256 + len(merges)}


class TokenEncoder:
    """Encodes texts as the ``tokenizers`` library does with the given file.

    Latin text goes through ``tiktoken`` with the same vocabulary, which is several
    times faster and gives the same ids. Parts with rare characters, special strings
    or no place to be cut go through ``tokenizers`` itself.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        import tiktoken
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        plain = not content.get("normalizer") and (content.get("pre_tokenizer") or {}) | {"trim_offsets": None} == {
            "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": None, "use_regex": True
        }
        ranks = _byte_ranks(content["model"]) if plain else None
        self._fast = tiktoken.Encoding("fast", pat_str=_PRE_TOKENS, mergeable_ranks=ranks, special_tokens={}) if ranks else None
        special = [re.escape(t["content"]) for t in content.get("added_tokens", [])]
        self._special = re.compile("|".join(special)) if special else None

    def _parts(self, text: str) -> Iterator[str]:
        at = 0
        divisible = len(text) > PART and not self._special_in(text)
        while divisible and len(text) - at > PART:
            cut = _BOUNDARY.search(text, at + PART)
            if not cut:
                break
            yield text[at : cut.start()]
            at = cut.start()
        yield text[at:]

    def _special_in(self, text: str) -> bool:
        return bool(self._special and self._special.search(text))

    def ids(self, text: str | None) -> np.ndarray:
        """The ids of a text; none for a null or empty one."""
        found = []
        for part in self._parts(text or ""):
            if self._fast and len(part) < 2 * PART and not _RARE.search(part) and not self._special_in(part):
                found.append(self._fast.encode_to_numpy(part, disallowed_special=()))
            else:
                found.append(np.array(self._tokenizer.encode(part, add_special_tokens=False).ids, np.uint32))
        return found[0] if len(found) == 1 else np.concatenate(found)


_encoders: dict[str, TokenEncoder] = {}


def encoder(path: str) -> TokenEncoder:
    """The encoder of this Python worker, which later tasks use again."""
    if path not in _encoders:
        _encoders[path] = TokenEncoder(path)
    return _encoders[path]


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` (without added special tokens)
    and ``over_limit`` (more than ``limit`` tokens) for every row, repeated ones
    included. A null or empty text has 0 bytes and 0 tokens. The tokenizer file
    must lie at the same path on every machine.
    """

    def count(column: pa.Array) -> list[pa.Array]:
        ids = encoder(tokenizer_path).ids
        counts = [len(ids(text)) for text in column.to_pylist()]
        n_bytes = pc.fill_null(pc.binary_length(column), 0).cast(pa.int64())
        return [n_bytes, pa.array(counts, pa.int64())]

    counted = annotated(docs, count, "n_bytes long, n_tokens long")
    return counted.select("row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
