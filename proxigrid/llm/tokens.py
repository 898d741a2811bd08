"""Token ids of whole texts inside Spark tasks, with a memory of the pieces already encoded.

Byte-level BPE never merges across the start of white space that follows a visible character, so a text
can be cut there, each distinct piece encoded once by the tokenizers library, and the ids joined. Texts
repeat few pieces many times, which makes this several times faster than encoding every text afresh,
with the same ids.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
from collections.abc import Callable
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark import Broadcast
from pyspark.sql import SparkSession

#: Pieces that one Python worker remembers before it starts afresh; about 250 bytes each.
REMEMBERED_PIECES = 1_200_000

_CUT = re.compile(r"(?<=\S)(?=[ \t\r\n])")
_NOT_PLAIN = re.compile(r"\s\s|[^\S \n]|^\s|\s$")
# A worker drops a broadcast once it turns to tasks that don't use it; its encoders and their pieces then go as well.
_loaded: WeakKeyDictionary[Broadcast, dict[str, TextEncoder]] = WeakKeyDictionary()


def read_tokenizer(path: str) -> tuple[str, bytes]:
    """Kind (file suffix) and contents of a tokenizer file, read where the session runs."""
    return Path(path).suffix, Path(path).read_bytes()


def tokenizer_digest(path: str) -> str:
    """Digest of the file's contents: two versions of a tokenizer never share one."""
    return hashlib.sha256(read_tokenizer(path)[1]).hexdigest()


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Send a tokenizer file (a few MB) to the executors, which then need no copy of their own."""
    return spark.sparkContext.broadcast(read_tokenizer(path))


def encoder(shared: Broadcast, result: str) -> TextEncoder:
    """This worker's encoder; ``result`` is "ids" (little-endian 32-bit ids as bytes) or "count"."""
    encoders = _loaded.setdefault(shared, {})
    if result not in encoders:
        encoders[result] = TextEncoder(*shared.value, result)
    return encoders[result]


class _Pieces(dict):
    """What each piece encodes to, found on first use; ``before`` is put in front of every piece."""

    def __init__(self, encode: Callable[[str], bytes | int], before: str):
        super().__init__()
        self.encode, self.before = encode, before

    def __missing__(self, piece: str) -> bytes | int:
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        found = self[piece] = self.encode(self.before + piece)
        return found


class TextEncoder:
    """Encodes whole texts with the tokenizers (.json) or sentencepiece (.model) library, without added tokens."""

    def __init__(self, kind: str, data: bytes, result: str):
        self.result = result
        self.special: list[str] = []
        self.by_piece = False
        if kind == ".json":
            from tokenizers import Tokenizer

            library = Tokenizer.from_str(data.decode())
            library.no_truncation()
            library.no_padding()

            def library_ids(text: str) -> list[int]:
                return library.encode(text, add_special_tokens=False).ids

            rules = json.loads(data)
            split = rules.get("pre_tokenizer") or {}
            self.special = [t["content"] for t in rules.get("added_tokens", [])]
            self.by_piece = (rules["model"].get("type") == "BPE" and not rules.get("normalizer")
                             and split.get("type") == "ByteLevel" and split.get("use_regex", True)
                             and not split.get("add_prefix_space") and not rules["model"].get("dropout"))
        elif kind == ".model":
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_proto=data)

            def library_ids(text: str) -> list[int]:
                return model.encode(text, num_threads=1)
        else:
            raise ValueError(f"no library for tokenizer files of kind {kind!r}")

        def whole(text: str) -> bytes | int:
            """The result for ``text`` straight from the library."""
            ids = library_ids(text) if text else []
            return len(ids) if result == "count" else struct.pack(f"<{len(ids)}I", *ids)

        # a plain function without a way back to this object, which is thus freed as soon as nothing uses it
        self.whole = whole
        self.first, self.spaced = _Pieces(whole, ""), _Pieces(whole, " ")

    def __call__(self, text: str | None) -> bytes | int:
        """The result for one text; a null text is empty."""
        if not text:
            return self.whole("")
        if not self.by_piece or any(s in text for s in self.special):
            return self.whole(text)
        found: list = []
        if _NOT_PLAIN.search(text):
            found.extend(map(self.first.__getitem__, _CUT.split(text)))
        else:
            for i, line in enumerate(text.split("\n")):
                if i:
                    found.append(self.first["\n"])
                head, *rest = line.split(" ")
                found.append(self.first[head])
                found.extend(map(self.spaced.__getitem__, rest))
        return sum(found) if self.result == "count" else b"".join(found)
