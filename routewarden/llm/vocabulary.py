"""Lookup tables for a byte-level BPE tokenizer, loaded from the ``tokenizers`` JSON format."""

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

NO_MERGE = -1


@dataclass(frozen=True)
class Vocabulary:
    """BPE tables: ``pieces`` maps token IDs to bytes, and ``merged`` maps merge ranks to IDs."""

    pieces: pa.BinaryArray
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged: np.ndarray
    special_ids: dict[bytes, int]

    @classmethod
    def read(cls, path: str | Path) -> "Vocabulary":
        """Load a tokenizer file, raising ValueError unless it is plain byte-level BPE."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer without normalisation"
            )
        ids = config["model"]["vocab"]
        pairs = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        merges = np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32)
        left, right, merged = merges.reshape(-1, 3).T
        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }

        alphabet = _byte_alphabet()
        to_byte = {ord(character): byte for byte, character in enumerate(alphabet)}
        by_id = {token_id: content for content, token_id in special_ids.items()}
        for piece, token_id in ids.items():
            if token_id not in by_id:
                by_id[token_id] = piece.translate(to_byte).encode("latin-1")
        pieces = pa.array(
            [by_id.get(token_id, b"") for token_id in range(max(by_id) + 1)],
            pa.binary(),
        )

        ranks = np.arange(len(merged))
        rank_by_id = np.full(len(pieces), NO_MERGE)
        rank_by_id[merged] = ranks
        if (np.maximum(rank_by_id[left], rank_by_id[right]) >= ranks).any():
            raise ValueError(
                f"{path} has merges that come before those of their own parts"
            )
        keys = _pair_keys(left, right)
        order = np.argsort(keys)
        return cls(
            pieces=pieces,
            byte_ids=np.array([ids[character] for character in alphabet], np.int32),
            pair_keys=np.append(keys[order], np.iinfo(np.int64).max),
            pair_ranks=np.append(order, NO_MERGE).astype(np.int32),
            merged=merged,
            special_ids=special_ids,
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token IDs, or `NO_MERGE` if it has none."""
        keys = _pair_keys(left, right)
        indices = self.pair_keys.searchsorted(keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], NO_MERGE
        )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _byte_alphabet() -> list[str]:
    """Return the byte-to-Unicode table: visible bytes map to themselves, others from U+0100 up."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    replacements = iter(range(0x100, 0x200))
    return [chr(byte if byte in visible else next(replacements)) for byte in range(256)]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )
