"""Token ids of texts, by the ``tokenizers`` and ``sentencepiece`` libraries.

The vocabulary file is read once, on the machine that starts the job, and travels
to the executors as a broadcast of its bytes (a few MB).
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

from geopulse.llm.words import utf8

# How byte-level BPE cuts a text before merging (the pattern published with the vocabulary).
BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Vocabulary:
    """A tokenizer file: its bytes, broadcast to the executors, and a digest that names this version."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as file:
            data = file.read()
        self.kind = os.path.splitext(path)[1]
        if self.kind not in (".json", ".model"):
            raise ValueError(f"{path}: expected a .json or .model tokenizer file")
        self.digest = hashlib.sha256(self.kind.encode() + data).hexdigest()
        self.data: Broadcast = spark.sparkContext.broadcast(data)

    def __getstate__(self):
        return {"kind": self.kind, "digest": self.digest, "data": self.data}

    def encoder(self) -> TextEncoder:
        """This worker's encoder for the vocabulary, loaded once per process."""
        return load_encoder(self.kind, self.digest, self.data)

    def id_type(self) -> str:
        """The smallest number type that holds every id."""
        return "<u2" if self.encoder().size <= 1 << 16 else "<u4"


@lru_cache(maxsize=2)
def load_encoder(kind: str, digest: str, data: Broadcast) -> TextEncoder:
    return TextEncoder(kind, data.value)


class TextEncoder:
    """Encodes whole texts without added begin, end or padding tokens and without truncation.

    ``tiktoken`` gives the same ids for plain byte-level BPE vocabularies several
    times faster, so those go through it.
    """

    def __init__(self, kind: str, data: bytes):
        # One thread for each Spark task.
        os.environ["RAYON_NUM_THREADS"], os.environ["TOKENIZERS_PARALLELISM"] = "1", "false"
        if kind == ".model":
            from sentencepiece import SentencePieceProcessor

            pieces = SentencePieceProcessor(model_proto=data)
            self.encode = lambda text: pieces.encode(text, num_threads=1)
            self.size = pieces.get_piece_size()
            return
        settings = json.loads(data)
        self.size = 1 + max([*settings["model"]["vocab"].values(), *[token["id"] for token in settings["added_tokens"]]])
        tokenizer = load_tokenizer(data)
        self.encode = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        if is_plain_byte_bpe(settings):
            self.encode = fast_encode(byte_bpe(settings), self.encode)

    def ids(self, text: str | None) -> np.ndarray:
        """The ids of a text as little-endian unsigned 32-bit numbers (none for null)."""
        return np.asarray(self.encode(utf8(text or "").decode("utf-8")), "<u4")


def load_tokenizer(data: bytes):
    """The ``tokenizers`` tokenizer of a .json file, for whole texts."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(data.decode("utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def fast_encode(encoding, encode_any: Callable[[str], list[int]]) -> Callable[[str], Sequence[int]]:
    """Encode with ``tiktoken``, and with ``encode_any`` the rare texts that it refuses.

    Its pattern matcher gives up on white space that runs on for hundreds of thousands of characters.
    """
    def encode(text: str) -> Sequence[int]:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return encode_any(text)

    return encode


def is_plain_byte_bpe(settings: dict) -> bool:
    """Byte-level BPE without normalisation, whose ids follow the order of its merges."""
    model, before = settings["model"], settings.get("pre_tokenizer") or {}
    if settings.get("normalizer") or model.get("type") != "BPE" or model.get("dropout") or model.get("ignore_merges"):
        return False
    if before.get("type") != "ByteLevel" or before.get("add_prefix_space", True) or not before.get("use_regex", True):
        return False
    if any(token["lstrip"] or token["rstrip"] or token["single_word"] for token in settings["added_tokens"]):
        return False
    pairs = (merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"])
    ranks = [model["vocab"]["".join(pair)] for pair in pairs]
    return all(a < b for a, b in zip(ranks, ranks[1:]))


def byte_bpe(settings: dict):
    """The ``tiktoken`` encoding for a plain byte-level BPE file."""
    import tiktoken

    special = {token["content"]: token["id"] for token in settings["added_tokens"]}
    byte_of = {char: byte for byte, char in byte_characters().items()}
    ranks = {bytes(map(byte_of.__getitem__, token)): rank
             for token, rank in settings["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special)


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + i) for i, byte in enumerate(hidden)}
